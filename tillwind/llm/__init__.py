"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions:

- Documents require only `doc_id` (an integer) and `text`. Null text is treated as empty, text is
  read in full regardless of length, and empty input yields an empty result with the usual schema.
- Per-document operators preserve all input rows, including duplicates, and their columns. Output
  columns replace input columns of the same name; other column names never conflict.
- Reused intermediate results are materialized under `spark.checkpoint.dir` to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
