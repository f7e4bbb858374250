"""Operators that prepare text corpora for training: each module holds one operator and its query."""
