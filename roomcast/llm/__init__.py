"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and one job of
``(spark, data_dir)`` that applies it to a whole table.
"""
