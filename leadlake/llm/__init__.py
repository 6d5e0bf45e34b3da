"""Text preparation for LLM training: extraction, filtering, deduplication and data layout.

Operators take and return DataFrames. Documents have a ``doc_id`` (bigint) and a ``text`` column;
null text is treated as empty. Other columns are passed through or ignored regardless of name,
except that a column added by an operator overwrites an existing one with the same name. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
