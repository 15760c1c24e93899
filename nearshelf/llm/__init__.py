"""Operators that prepare a text corpus for training language models.

They share these conventions:

- Column names are passed as arguments. An operator that adds columns overwrites any input column
  of the same name and preserves the rest.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Text is never truncated, and an empty input produces an empty result.
- An input may be scanned more than once, so it should be a materialized table.
- Intermediate results are stored under ``spark.checkpoint.dir``, and random values are derived from
  hashes of the data, so task retries are deterministic.
"""
