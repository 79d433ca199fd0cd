"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: a function over DataFrames with its own
parameters, and a thin ``*_job(spark, root)`` that applies it to a whole staged
table. Nothing outside this subpackage imports it.
"""
