"""Corpus preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame of documents with a string ``text`` column and, where documented, an integer ``doc_id``. They
preserve all input rows, including duplicates, and add output columns. Input columns with the same name are overwritten;
all others pass through. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
