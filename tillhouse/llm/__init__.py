"""Preparation of training corpora for language models: extraction, filtering, deduplication and packing.

The operators take document DataFrames with ``doc_id`` and ``text`` columns. Spark handles partitioning, shuffles
and joins; within a task, numpy and Arrow process batches of a few megabytes. Nothing else in the library
depends on this package. See README.md in this folder for a description of each operator.
"""
