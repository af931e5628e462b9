"""tradefloor: market-data and store analytics as composable PySpark jobs.

Every public job is a plain function over DataFrames (or over a folder of
Parquet tables) that returns a DataFrame and leaves physical planning to
Catalyst.  The market side turns raw daily quotes into indicators,
probability statistics, rule-based recommendations, per-symbol direction
models and strategy evaluations for every symbol at once.  The store side
covers catalogue, cart, order and customer analytics, table maintenance and
snapshot synchronisation with Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so per-group
# steps (applyInPandas) run even where the package is not installed on the
# executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
