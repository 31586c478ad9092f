"""backcast: forecast backtesting and model comparison as Spark DataFrame jobs.

The library turns raw observation feeds into clean regular panels, cuts
leakage-free rolling evaluation windows, runs baseline and statistical
forecasters across every series at once, scores point and quantile forecasts,
and ranks models with leaderboards, pairwise tables and bootstrap intervals.

Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``backcast.plans`` read the input tables from a folder and return the result
without collecting anything to the driver.
"""

__version__ = "0.8.0"

# Functions handed to Python workers (Pandas UDFs) are shipped by value, so
# executors need no installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # an older cloudpickle without by-value registration
    pass
