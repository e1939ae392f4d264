"""Operators that transform a table of documents into training data for language models.

The input has an integer ``doc_id`` column and a ``text`` column; some operators also read ``lang``
or ``source``. Unless an operator documents otherwise:

* it returns one row per input row, so duplicates are preserved and empty input produces empty
  output;
* null text is treated as an empty string, and text is never truncated;
* a null ``doc_id`` is preserved and sorts last;
* unused columns are ignored, and input columns named like an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
