"""Spark jobs that turn a wafer plant's spreadsheets into published measurement data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run on Python workers are shipped with their tasks.
# Executors need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
