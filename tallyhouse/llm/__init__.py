"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a document is a distinct (ID, text) pair, so null IDs are valid and duplicate rows get identical results;
- columns that an operator does not use are ignored, regardless of their names;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
