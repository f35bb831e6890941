"""Prepare text corpora for training language models: filter, deduplicate, inspect and tokenize.

All operators in this package follow these conventions:

- Per-document operators add columns and keep every input row, including duplicates. An input column
  with the same name as an added column is overwritten.
- Cross-document operators read only the id and text columns, so other input columns cannot cause
  name collisions.
- Intermediate results are stored under `spark.checkpoint.dir`, and all randomness is seeded, so a
  retried task produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
