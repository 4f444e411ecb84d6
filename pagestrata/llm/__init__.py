"""Operators that prepare crawled text for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its helpers ship with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
