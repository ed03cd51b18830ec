"""Operators that turn web archives, pages and documents into a corpus for training language models.

Each operator is a DataFrame transformation in its own module; ``queries`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
