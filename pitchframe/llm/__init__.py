"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
