"""Operators that turn a raw text corpus into training data for language models.

A *document* has an integer ``doc_id`` and a string ``text``; some operators also read ``lang`` and ``source``.
A *word* is a run of characters other than ASCII whitespace.

Operators that add columns overwrite existing columns of the same name and preserve all others. Executor-side code
in this package is pickled by value with each task, so executors need only its third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
