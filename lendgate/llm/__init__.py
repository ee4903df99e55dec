"""Transformations that prepare a text corpus for language model training.

Each takes documents with an integer ``doc_id`` and a ``text`` column, and documents how it handles
nulls, ties and duplicate rows. ``jobs`` applies them to stored tables. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
