"""The only Python code that runs on executors: NumPy kernels over bounded chunks of data partitioned by Spark.

These modules import nothing else from the package and are pickled by value with each task, so executors need only
NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
