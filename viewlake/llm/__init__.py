"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames of documents, web pages, vectors
or conversations; ``queries`` applies them to whole tables.
"""
