"""Operators that turn raw pages and documents into training data for language models.

All operators follow the same conventions:

- Documents have an integer ``doc_id`` and a ``text``; pages have a ``url`` and ``html``.
- Null text is treated as empty, and text is never truncated.
- An operator that adds columns overwrites input columns of the same name and preserves the rest.
- Token ids are encoded as binary values of little-endian unsigned 32-bit integers, which
  ``numpy.frombuffer(ids, "<u4")`` reads without a copy.
- Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
