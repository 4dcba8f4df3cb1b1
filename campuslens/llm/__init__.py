"""Operators that prepare text and vectors for training language models.

Python functions of this package travel to Spark's workers by value, so only
the driver needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
