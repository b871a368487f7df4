"""Operators that prepare a text corpus for training a language model. Nothing else in Tillbook depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
