"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator, which works on any DataFrame with the right
columns, and one job ``name(spark, tables_dir)`` that applies it to a folder
of tables (``documents``, ``labels``, ``embeddings``).
"""
