"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function over DataFrames with its own
parameters, and a job of ``(spark, data_dir)`` that applies it to a whole table.
"""
