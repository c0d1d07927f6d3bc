"""Spark jobs that load, check and report a national greenhouse-gas inventory."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few Python file decoders with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
