"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` or
``source``. Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Each operator
selects its input columns before adding any, so extra columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
