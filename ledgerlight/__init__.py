"""ledgerlight: customer and revenue analytics on Spark.

Table profiling and data-quality grading, churn scoring, per-series revenue
forecasts, RFM segmentation and isolation-forest anomaly screening, each as
DataFrame-in, DataFrame-out operators that run on Spark SQL, MLlib and
Structured Streaming.

Layout:

* ``functions``  column-expression helpers (rounding, binning, quantiles)
* ``sources``    declared-schema readers, CSV and JSON request parsers, the analysis store
* ``operators``  the analyses themselves, one module per family
* ``plans``      end-to-end jobs that read a data folder and compose operators
* ``streaming``  Structured Streaming versions of the scoring and rollup jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (Arrow-batch scoring, per-group fits,
# the CSV tokenizer) are shipped by value, so executors need only PySpark,
# NumPy and pandas, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
