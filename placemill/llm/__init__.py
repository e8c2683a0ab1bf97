"""Operators that turn crawled pages, documents and conversations into training data.

Nothing else in the library imports this package. `queries` applies each operator to the tables in
a data directory.
"""
