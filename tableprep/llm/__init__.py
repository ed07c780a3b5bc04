"""Operators that prepare text, web pages and embeddings as language-model training data.

The functions that run inside Python tasks travel with each job, so executors
need the libraries the operators import but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
