"""NumPy kernels that run inside Spark tasks, each on a block of bounded size.

They are pickled by value and import nothing else from this library, so executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
