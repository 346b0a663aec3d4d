"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own general interface and the job that
applies it to a whole table of documents, pages, conversations or embeddings.
"""
