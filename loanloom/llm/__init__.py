"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Per-document operators add their columns to every input row, including duplicates, and overwrite input columns
  with the same names. Other columns pass through unchanged and may be null.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
