"""Trip analytics for shared-vehicle fleets on Apache Spark.

A parked vehicle is polled every two minutes and sends no pings while it is rented, charging or under
maintenance. This package ingests those pings, infers trips from the gaps between them, and maintains
daily tables, streaming tables, reports and models on top of them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
