"""An e-commerce data warehouse implemented as PySpark jobs.

Landing files are ingested into raw tables, and their changes are merged into staging tables that
feed marts, dashboards and reports. Every job is a function that takes a SparkSession and a data
directory, and is defined in the ``jobs`` module of its subject area.
"""
