"""Condition monitoring of motor bearings on Apache Spark.

Splits vibration recordings into windows, extracts eight features per window, and loads them into a
two-table store for reporting and anomaly detection. Images of bearing surfaces are classified
using transfer learning.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its helpers are serialised with each task. Executors then need
# NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
