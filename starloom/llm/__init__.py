"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and every input row gets its own result;
- an empty input produces an empty result with the usual schema;
- extra columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
