"""A commerce data warehouse built from Spark jobs.

Orders, customers and products are ingested from a shop API, an ERP and other feeds. They are landed in
bronze, cleaned into silver, modelled as a star schema in gold and served as reports.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle worker functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
