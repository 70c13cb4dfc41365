"""Operators that prepare text, pages and vectors as training data.

Their Python helpers travel to the executors with each task, so a cluster
needs only numpy, pyarrow and the libraries an operator names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
