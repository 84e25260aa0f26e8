"""NumPy kernels that run inside tasks, on groups whose size Spark has already bounded.

They are pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
