"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenization and archiving.

Operators take a DataFrame with `doc_id bigint` and `text string` unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
