"""Operators that prepare web-crawl text as training data for language models.

Task-side code is shipped to the executors by value, so they need not have
the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
