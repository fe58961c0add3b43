"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with a ``text`` column and, where documents must be identified, a bigint ``doc_id``. Unless
documented otherwise, an operator preserves every input row, including duplicates, and adds its result columns. Other
columns pass through, except that a result column overwrites an input column of the same name. Null text is treated as
an empty string, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
