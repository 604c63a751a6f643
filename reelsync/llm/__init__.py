"""Operators that turn raw web text into training data, as Spark jobs.

Every module holds one operator with a general interface and one function of
``(spark, tables_dir)`` that applies it to the tables ``documents``, ``pages``,
``labels`` and ``benchmark`` of a folder. Nothing outside this package imports it.
"""
