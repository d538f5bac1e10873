"""Preparation of text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to stored tables. Operators read the id and text columns named by their
arguments, so other columns of the input never clash with theirs.
"""
