"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- a null id is treated as a regular id, and each duplicate row produces its own result;
- empty input returns an empty result with the expected schema;
- extra columns are preserved, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
