"""Structured Streaming jobs that incrementally update tables as raw files arrive.

Each ``start`` streams raw tables from an inbox directory and writes its tables and checkpoints to a target
directory. By default it processes the available data and stops; with a trigger interval it keeps
running. Late rows are never dropped, so there are no watermarks. State that would therefore grow
unbounded is stored in tables rather than on the executors, and every micro-batch is safe to replay.
"""
