"""Operators that turn raw web text into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Row-level operators add their columns to
the input, overwriting any with the same name, and preserve all rows, including duplicates.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
