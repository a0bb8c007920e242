"""Operators that prepare a text corpus for training language models.

Functions that run inside Python tasks travel with the task, so workers need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
