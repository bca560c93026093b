"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` and `text` columns. Other columns pass through unless an output
column of the same name overwrites them. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
