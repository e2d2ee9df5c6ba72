"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
