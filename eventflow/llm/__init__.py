"""Jobs that prepare text corpora for training language models.

Each module holds one operation as functions from DataFrame to DataFrame;
``jobs`` applies them to a folder of landed tables.  Functions that run in
Python workers are sent to them by value, so executors need NumPy and PyArrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
