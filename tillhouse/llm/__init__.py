"""LLM training data preparation: filtering, deduplication, redaction, mixing and sharding.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. IDs should be
non-null and unique; each operator documents its behaviour when they are not. Other columns pass through
regardless of name, except that an operator's output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
