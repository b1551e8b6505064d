"""Prepare text for training language models: archive, clean, deduplicate, decontaminate and mix.

Every operator takes a DataFrame with ``doc_id`` and ``text``, and handles edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Other columns are ignored, so their names never collide with output columns.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
