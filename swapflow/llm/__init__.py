"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text`. Unless
documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- A null `doc_id` is a valid id and sorts first.
- Rows with the same `doc_id` but different text are distinct documents, ordered by text hash.
- Rows with the same `doc_id` and text count as one document, and each row receives its result.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect the result. Any named like an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
