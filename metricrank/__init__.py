"""Ranking from implicit feedback by collaborative metric learning, on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from metricrank.factors import Factors
from metricrank.settings import InvalidSettings, Settings

__all__ = ["Factors", "InvalidSettings", "Settings"]

# Pickle task-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
