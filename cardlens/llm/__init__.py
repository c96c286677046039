"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. ``queries`` runs its operators on a directory of
tables. Unless documented otherwise, every operator follows these conventions:

* Each input row is returned once, including duplicates and rows with null ids, with the results in
  a new struct column named by ``output``. An existing column with that name is replaced. All other
  columns pass through unchanged, regardless of their names.
* Null text is treated as an empty string, and long text is never truncated.
* Empty input produces an empty result with the same schema.
* Spans are zero-based, end-exclusive code point offsets.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
