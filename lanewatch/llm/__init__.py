"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators follow two conventions:

* Row-wise operators return every input row, including duplicates, and add their results as new
  columns. These overwrite input columns of the same name.
* Operators that join documents by id read only the columns they need, drop rows with a null id,
  and deduplicate by id (see :func:`.corpus.deduplicate_by_key`).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
