"""Operators that prepare text corpora for training language models.

Each module defines one operator, a function from DataFrames to a DataFrame; ``queries`` applies them to a directory
of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
