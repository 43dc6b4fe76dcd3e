"""Training data preparation for language models: filtering, deduplication, mixing, tokenisation.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, and follow these
conventions unless documented otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- Reports have one row per input row, so duplicate rows and rows with a null id are preserved.
- Other columns are ignored, regardless of name. Operators that return full rows overwrite any
  input column that has the same name as an output column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
