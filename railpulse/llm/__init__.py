"""Training corpus preparation: filtering, deduplication, mixing, tokenization and search.

The rest of the library does not depend on this package. See README.md in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
