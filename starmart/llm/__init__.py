"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or web pages) and a
``*_job(spark, source_dir)`` that applies it to a whole input table.
"""
