"""Preparing text corpora for training language models: mixing, filtering and deduplication.

Nothing else in the library imports this subpackage. Every operator takes DataFrames and
returns one; each module also has a ``<name>_job(spark, folder)`` that applies its operator
to the tables below ``folder``.
"""
