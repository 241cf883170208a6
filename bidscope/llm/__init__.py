"""Preparation of text corpora for training language models, on Spark DataFrames.

Functions of this package that run inside tasks travel with the job, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
