"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame, reads only its documented columns, and returns a DataFrame.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed. Referenced models are
# serialised with it; Spark broadcasts any serialised function larger than a megabyte.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
