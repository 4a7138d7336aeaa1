"""Operators for preparing text corpora for language-model training.

Each module holds one operator as DataFrame → DataFrame functions; ``queries`` applies them
to the ``documents``, ``pages`` and ``embeddings`` tables of a folder.  The package's code is
shipped to executors by value, so tasks need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
