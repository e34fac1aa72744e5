"""Spark jobs for common analytics workloads, from cleaning raw exports to decision support and forecasting.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs of each subject area and ``streaming`` the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
