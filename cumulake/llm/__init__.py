"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own interface, and a ``..._query``
function that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python workers run these functions without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
