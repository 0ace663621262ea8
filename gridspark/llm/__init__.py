"""Text corpus preprocessing for language models: filtering, deduplication, scoring and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
