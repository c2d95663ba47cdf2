"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is a valid id and sorts first;
- extra columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
