"""Prepare a text corpus for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. For all of them:

* Null text is treated as an empty string, and text is never truncated.
* IDs may be null or non-unique. Each input row gets its own result, including duplicate rows.
* Other columns are never read, regardless of their names. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
