"""Preparation of training text for language models, as Spark jobs over tables of documents,
pages and embeddings.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to a folder of tables with production parameters.
"""
