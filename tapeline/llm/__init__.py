"""Preparing text corpora for language-model training: filtering, de-duplication, privacy, mixing, tokens.

Each module holds one operator on DataFrames; ``jobs`` applies them to stored
tables. Nothing else in the library depends on this package.
"""
