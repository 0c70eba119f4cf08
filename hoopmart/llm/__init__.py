"""Operators that turn a large text corpus into training data for language models.

Most take a DataFrame with a bigint ``doc_id`` and a string ``text``. See ``README.md`` in this
folder for what each does and how it scales. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
