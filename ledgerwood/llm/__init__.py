"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and nulls in other columns are treated as ordinary values;
- ids may be null or duplicated, since a document is identified by its id and text together;
- empty input produces an empty result with the usual schema;
- other columns pass through regardless of name, unless an output column of the same name
  overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
