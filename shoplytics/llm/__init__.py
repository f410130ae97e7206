"""Operators that clean, filter and pack text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions with the job, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
