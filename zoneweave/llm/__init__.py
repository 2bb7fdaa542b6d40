"""Text corpus preprocessing for language model training.

The operators take DataFrames with fixed column names, such as ``doc_id`` and ``text``. Other
columns are ignored or passed through, and output columns overwrite input columns of the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
