"""Text corpus preprocessing for language model training.

A *document* is a row with an integer ``doc_id`` and a ``text``. All operators share this contract:

- All columns are nullable, and null text is treated as an empty string.
- Ids need not be unique. Reporting operators return one row per input row, including duplicates,
  and use a ``fingerprint`` to distinguish rows with the same id.
- Other columns are ignored or passed through, regardless of their names. A column added by an
  operator overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
- Results do not depend on input order or partitioning.
- Intermediate tables are written to shared storage at ``spark.checkpoint.dir``, so jobs tolerate
  executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
