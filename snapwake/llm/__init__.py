"""Training data preparation for language models: extract, filter, deduplicate, mix and pack.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- An operator that adds columns overwrites any with the same names and preserves the rest.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the cluster's shared directory, so losing an executor only
  requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
