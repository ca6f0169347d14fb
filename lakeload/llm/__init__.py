"""Operators that prepare text corpora for training language models.

Functions that run on the executors ship by value, so the executors need
numpy, pyarrow, xxhash and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
