"""eventflow: move shop events from staged files and an operational table, through a message
topic, into an analytics table, with one set of DataFrame transformations for batch jobs and
for checkpointed Structured Streaming."""

__version__ = "0.1.0"
