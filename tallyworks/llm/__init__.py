"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all follow this contract:

- Each input row produces one output row, and empty input produces an empty result.
- Other columns are passed through without being read. On a name collision, the output column
  overwrites the input column.
- Null text is treated as empty. Texts are never split or truncated; a task needs memory for one
  shard of a few megabytes or for its longest text, whichever is larger.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows
  with the same id and text get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
