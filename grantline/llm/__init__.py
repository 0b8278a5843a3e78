"""Operators that prepare text collections for training language models.

Each module holds one operator with its general interface;
:mod:`grantline.llm.queries` applies them to the tables of a data folder.
Nothing outside this subpackage imports it.

Functions that run inside tasks are sent to the executors by value, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
