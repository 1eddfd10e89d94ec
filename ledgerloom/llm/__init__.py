"""Text preprocessing for language-model training: filtering, deduplication, sanitising, formatting and packing.

The document operators take a DataFrame with `doc_id` (an integer) and `text`, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a document and gets its own result, even if its id is null or duplicated. Where order
  matters, null ids sort last and different texts with the same id are ordered by their hash.
- Other columns are passed through regardless of name, except that a result column replaces an
  input column of the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
