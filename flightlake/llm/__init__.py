"""Text corpus preprocessing for language model training.

* Filtering: ``toxicity``, ``language`` and ``urls``.
* Deduplication and similarity: ``simhash``, ``repeats``, ``sketches`` and ``neighbours``.
* Tokenization: ``tokens``, ``bpe``, ``token_files`` and ``packing``.
* ``queries`` applies each of them to a data directory.

Spark handles partitioning, joins and aggregation. Byte-level computation runs inside tasks, using
NumPy and Arrow on slices of bounded size. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
