"""Operators that turn crawled pages, documents and embeddings into training data.

Each operator takes DataFrames and returns one; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
