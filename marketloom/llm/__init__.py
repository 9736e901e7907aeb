"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id bigint`` and ``text string``, and handle edge cases consistently:

- Extra columns are ignored, regardless of name. Operators that return documents pass them through.
- ``doc_id`` may be null or duplicated. Each input row gets its own output row, and identical rows get the same result.
- Empty input produces an empty result with the same output schema.
- Texts are processed whole. Each text must fit in a task's memory, but groups of texts do not need to.

Each operator's docstring describes how it handles null and empty texts and how it breaks ties.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
