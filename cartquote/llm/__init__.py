"""Operators that turn raw documents, web pages and chats into training data.

Each operator takes and returns DataFrames and selects only the columns it needs, so extra input
columns cannot cause name collisions. ``queries`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
