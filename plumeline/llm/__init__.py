"""Text preprocessing for language model training: archives, filtering, deduplication and packing.

Nothing else in plumeline depends on this package. See :mod:`plumeline.llm.corpus` for how its
operators handle edge cases in input rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
