"""Operators that prepare text for training language models.

Each module is one operator over DataFrames of documents, conversations or
vectors, with a short report of ``(spark, folder)`` beside it that applies
the operator to a whole table.  Nothing outside this package imports it.
"""
