"""Text preparation for language-model training: filtering, deduplication, mixing and packing.

Document operators take a DataFrame with ``doc_id`` and ``text``. All other columns are preserved,
except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
