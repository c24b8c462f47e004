"""Spark utilities for operators: shared storage, bounded collects, joins and iterative passes."""

from pyspark import cloudpickle

import fitloom

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(fitloom)
