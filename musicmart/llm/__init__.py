"""Text preprocessing for language model training: filtering, deduplicating, tokenizing and sharding a corpus.

Documents are rows with ``doc_id`` and ``text`` columns. Other columns pass through unless overwritten by an output
column of the same name. Nothing else in the library depends on this package; see its ``README.md``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
