"""Preprocessing of text, conversations and embeddings for language model training.

Each operator has its own module. `shared` contains common utilities, and `queries` applies the
operators to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
