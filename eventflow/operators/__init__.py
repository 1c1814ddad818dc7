"""DataFrame -> DataFrame operators. They work the same on batch and streaming frames."""
