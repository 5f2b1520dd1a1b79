"""Text preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Each operator takes a DataFrame with its required columns, usually ``doc_id`` and ``text``, and ignores
all other columns, whatever their names. Null text is treated as empty, and an empty input produces
an empty result. ``sensorlake.llm.queries`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
