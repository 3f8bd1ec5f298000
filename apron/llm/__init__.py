"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. The operators take and return DataFrames or
Columns; ``jobs`` applies each to its input table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
