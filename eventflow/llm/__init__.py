"""Preparing text for language-model training: quality rules, deduplication, decontamination,
personal data, tokenisation, scoring, web archives and chat formatting, as Spark jobs.

Each module holds one operator on DataFrames and the job that applies it to a folder's tables.
"""
