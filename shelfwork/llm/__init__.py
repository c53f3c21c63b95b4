"""Text corpus preprocessing for language model training.

Operators read the `doc_id` (integer) and `text` columns and ignore or pass through the others.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
