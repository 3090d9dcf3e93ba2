"""Operators that turn a web corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They process the
full text, treat null text as empty, and allow extra columns of any name. Operators that filter or
edit documents preserve all input columns. ``queries`` applies each operator to the tables in a
data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
