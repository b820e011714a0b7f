"""Operators that prepare text for training language models. Nothing else in the library imports them.

Operators that add columns overwrite input columns with the same names and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
