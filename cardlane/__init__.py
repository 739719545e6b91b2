"""cardlane: card-transaction ingest, staging, fraud scoring and monitoring on Spark.

The package is a set of lazy ``Column -> Column`` and ``DataFrame -> DataFrame``
operators that work the same on tables and on streams:

* ``functions``  - scalar column functions: event parsing, tokenization, enrichment, risk rules.
* ``sources``    - readers and writers: tables, broker envelopes, landing files, binary records.
* ``operators``  - DataFrame operators: validation, deduplication, staging, signals, scoring, marts, monitors.
* ``streaming``  - Structured Streaming jobs built from the same operators.
* ``plans``      - end-to-end jobs that read the source tables of a folder and return a result.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions (pandas UDFs, foreachBatch handlers) by value, so Python
    # workers run them even where the package is not installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
