"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. They read only their documented columns, so extra columns
never conflict, and they treat null text as empty. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
