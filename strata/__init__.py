"""strata: a PySpark library for a layered (Bronze, Silver, Gold) data lake fed by web APIs.

It lands paginated social-search responses, weekly weather forecasts, hourly price bars and
trade ticks, flattens nested JSON into flat tables, computes engagement and price aggregates,
finds missing partitions for backfill and evaluates binary churn classifiers. Every step is a
plain function from DataFrame to DataFrame, with reading and writing at the edges.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions (pandas UDFs, fetchers) to Python workers by value, so executors
# do not need the package installed on their own path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
