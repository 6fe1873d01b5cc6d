"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- it reads the columns ``doc_id`` (an integer) and ``text``, and treats null text as an empty string;
- invalid UTF-8 bytes are decoded as the replacement character;
- null and duplicate ids are allowed, and a result is computed for every input row;
- other columns pass through, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need only the third-party libraries installed and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
