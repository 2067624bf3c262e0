"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

The operators read the columns ``doc_id`` (an integer) and ``text`` and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD. Input text is never truncated.
- Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Other columns are never read, so their names cannot collide. Reports omit them; filters pass them through.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
