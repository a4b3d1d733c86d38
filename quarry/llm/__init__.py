"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and the query that applies
it to the tables of a folder. All of them keep intermediate tables in the session's shared
checkpoint folder, so a lost executor costs only the recomputation of its own tasks.
"""
