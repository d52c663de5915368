"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames;
``reports`` holds their job forms over a data folder.
"""
