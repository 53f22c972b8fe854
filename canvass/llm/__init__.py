"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns Spark DataFrames;
``jobs`` applies them to the ``documents`` table of a tables folder.
"""
