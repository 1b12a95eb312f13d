"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames (search, tokenization,
deduplication, quality scoring, source mixing, URL rules) with the functions
``*_query(spark, root)`` that run it over tables stored as
``<root>/<table>.parquet``.  Shared helpers: ``text`` (words and hashes over
Arrow text columns), ``repeats`` (finding repeated windows across documents)
and ``components`` (connected components).

The package must be importable on the executors too.
"""
