"""Text preprocessing for language model training: deduplication, labelling, mixing and tokenization.

The text operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, null text is treated as empty, ids may be null or duplicated, empty input produces empty output, and
other columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
