"""Train binary classifiers on large tables and serve them on message streams, with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle functions by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
