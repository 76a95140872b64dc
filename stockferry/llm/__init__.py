"""Text preprocessing for language model training: archiving, filtering, deduplication, formatting and packing.

A documents DataFrame has the columns `doc_id` and `text`. Unless an operator documents otherwise, null text is treated
as empty, null and duplicate ids are passed through, each input row produces one output row, empty input produces empty
output, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
