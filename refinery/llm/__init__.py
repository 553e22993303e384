"""Operators that prepare text corpora, embeddings and web pages for training language models.

Every module holds one operator with a general interface (any table, any
column names) and a thin job ``(spark, data_dir) -> DataFrame`` that applies
it to a whole table. The rest of the library does not depend on this package.
"""
