"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need NumPy,
pandas, PyArrow and the tokenizer libraries, but not the package itself.

All operators follow two conventions. Null text is treated as an empty string. Unused columns are passed through or
ignored regardless of their names, except that an output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
