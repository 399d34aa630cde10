"""Operators that turn raw pages and documents into training data for language models.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
