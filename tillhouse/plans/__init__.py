"""The shop's data pipelines, with one package per domain.

In each package the ``jobs`` module holds the entry points, which take a SparkSession and directory
paths. The other modules operate on DataFrames and tables. The ``.sql`` files are described in
:mod:`tillhouse.specs`.
"""
