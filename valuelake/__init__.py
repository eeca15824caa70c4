"""valuelake: company fundamentals, DCF valuation and market news on Apache Spark.

Every job is a DataFrame plan over all companies and tickers at once:

* ``sources``   - typed readers for the landed tables, the fact store and the sinks.
* ``functions`` - Column expressions (label keys, normal forms, DCF arithmetic, ids).
* ``operators`` - DataFrame -> DataFrame steps (reshape, match, profile, price, clean).
* ``plans``     - named jobs that read a data folder and return a DataFrame.
* ``streaming`` - incremental loads built on Structured Streaming.
* ``cli``       - ``python -m valuelake list`` / ``run <job> <data_dir>``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Send functions that run on executors along with their job, so that workers need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
