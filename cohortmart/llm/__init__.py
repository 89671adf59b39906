"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or conversations;
``jobs`` applies them to the stored tables. Work is partitioned by Spark, and
tables that are read more than once are written below the shared folder named
by ``spark.checkpoint.dir``.
"""
