"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from a DataFrame of documents (or
conversations) to a DataFrame, and a job of ``(spark, data_dir)`` that applies
it to a whole table.  Nothing outside this package imports it.
"""
