"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Most operators take *documents*: a DataFrame
with an integer ``doc_id`` column and a ``text`` column. All other columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
