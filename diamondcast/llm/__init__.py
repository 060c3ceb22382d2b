"""Operators that prepare web text for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Jobs carry this package's functions to the executors, which needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
