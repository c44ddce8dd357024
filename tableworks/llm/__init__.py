"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; the functions that take
``(spark, folder)`` run it over the tables of a folder. No other part of the
library imports this subpackage.
"""
