"""Spark jobs for a game-rental shop.

The shop keeps six tables (users, games, rentals, rental_lines, invoices,
payments) and receives logs of requests (sign-ups, rent requests, returns,
payments, checkouts) and a stream of cart actions.  Every job here takes
DataFrames, or a folder of Parquet tables, and returns DataFrames, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   reading and writing the shop tables (Parquet, JDBC)
* ``functions`` column expressions shared by the jobs (dates, fees, text)
* ``operators`` the jobs themselves, one module per business area
* ``plans``     ready-to-run jobs of ``(spark, base_dir)`` over a table folder
* ``streaming`` Structured Streaming versions of the cart and rental rules
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (Arrow folds, stateful
# stream handlers) are shipped to the workers by value, so the workers need no
# copy of the package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
