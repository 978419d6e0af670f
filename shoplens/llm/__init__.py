"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents and a query that
applies it to the tables of a folder.
"""
