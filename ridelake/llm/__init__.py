"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents, embeddings or
conversations; ``queries`` applies them to the tables of a folder.
"""
