"""Limit-order-book analytics on Spark: feature bars, imbalance studies and direction forecasts."""

import sys

from pyspark import cloudpickle

from depthline.config import MINUTE_FEATURES, FeatureConfig, ModelConfig

__all__ = ["MINUTE_FEATURES", "FeatureConfig", "ModelConfig"]

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy, pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
