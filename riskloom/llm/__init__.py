"""Preparation of language-model training data: filtering, deduplication, search, tokens, packing.

Every module holds one operator. Its functions take and return DataFrames;
one function per module runs the operator over a whole tables folder. Nothing
else in the library imports this package.

The functions that run inside tasks are sent to the executors with the job, so
the library needs to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
