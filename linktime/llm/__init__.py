"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables (``documents``, ``pages``, ``labels``).
"""
