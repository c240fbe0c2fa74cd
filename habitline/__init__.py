"""Audience analytics for browser click logs on Apache Spark.

The core metric is the number of users who visit each site category on several distinct days.
``operators`` holds the DataFrame transformations, ``jobs`` and ``streaming`` wrap them with file
I/O, ``models`` trains on the log, and ``plans`` runs all of these against a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
