"""Operators that prepare a text corpus for training language models.

Each module defines an operator that takes and returns DataFrames, followed by a query that applies it
to a directory of tables. Executor-side code that processes one batch of rows is in `tillhouse.llm.kernels`.
Nothing else in the library depends on this package.
"""
