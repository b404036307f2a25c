"""LLM training data preparation: filtering, deduplication, tokenization, sharding and search.

Nothing else in starlens imports this package. Its task code is pickled by value and shipped with
each job, so executors need its third-party dependencies but don't need starlens installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
