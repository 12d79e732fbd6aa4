"""Prepare a text corpus for language-model training.

The operators extract, score, clean, deduplicate, mix and pack documents, and search their
embeddings. Each takes DataFrames, and most modules end with a query that applies the operator to a
directory of tables. The rest of the package does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
