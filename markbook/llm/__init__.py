"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Its Python kernels are pickled by value and
shipped with their tasks, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
