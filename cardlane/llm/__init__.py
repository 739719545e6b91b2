"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. Functions named after a job take
``(spark, folder)``, read their table from the folder and return one row per document (or page,
or piece); the operators below them take any DataFrame with the named columns.

Common rules: a null text counts as empty, repeated rows are separate rows and each gets its own
result row, and columns an operator does not need never get in its way.
"""
