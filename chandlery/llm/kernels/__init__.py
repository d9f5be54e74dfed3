"""NumPy kernels for the corpus operators. Each processes one bounded slice of an Arrow batch.

Kernels are pickled by value with their tasks, so executors do not need this package installed.
"""

from pyspark import cloudpickle

import chandlery.llm

cloudpickle.register_pickle_by_value(chandlery.llm)
