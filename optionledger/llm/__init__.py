"""Operators that prepare a corpus for training a language model.

Nothing else in the library depends on this subpackage. `queries` applies each operator to the
input tables; the other modules accept DataFrames from any source.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
