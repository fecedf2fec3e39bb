"""Export, clean and analyse plant historian, laboratory and workbook data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task.
# Executors need PyArrow and NumPy, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
