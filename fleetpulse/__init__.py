"""Device-activity analytics and grounded question answering on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so the package only needs to be
# installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
