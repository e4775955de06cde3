"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a `DataFrame -> DataFrame` function and, beside it, the
report that applies it to a folder of tables with production parameters.
"""
