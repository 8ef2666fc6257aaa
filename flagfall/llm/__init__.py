"""Operators that prepare a text corpus for training language models. Nothing else in Flagfall depends on them."""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
