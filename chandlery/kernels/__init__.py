"""Numeric kernels with no built-in Spark equivalent. Each processes one bounded group of rows.

Kernels are pickled by value and shipped with the tasks that call them, so executors need only
NumPy, pandas and PyArrow installed, not this package.
"""

from pyspark import cloudpickle

import chandlery

cloudpickle.register_pickle_by_value(chandlery)
