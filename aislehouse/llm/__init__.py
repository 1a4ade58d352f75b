"""Operators that prepare text corpora for language-model training.

Functions that run on executors are sent along with their code, so that the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
