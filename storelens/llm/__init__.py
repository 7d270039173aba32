"""Corpus preparation for language-model training, as Spark jobs over a ``documents`` table.

Each module holds one operator with its own interface and a thin query
function ``(spark, tables_dir)``.  Nothing else in the library imports it.
"""
