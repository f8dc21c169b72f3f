"""Spark operators that prepare web text for training language models.

Each module holds one operator with a general interface on DataFrames or
columns; :mod:`wxarchive.llm.jobs` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
