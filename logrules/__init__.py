"""Web access-log analytics on Spark DataFrames and Structured Streaming.

The library ingests access-log lines from a message log, parses them into
typed records, reconciles them with the record stored for each client, runs
report rules on the result and publishes tables and search documents.

Packages:

* ``logrules.functions``: column expressions (text decoding, strict integer
  parsing, time bucketing, log-date parsing).
* ``logrules.sources``: readers for the message log, the stored-record dump,
  key-value write histories and CSV round trips.
* ``logrules.operators``: DataFrame-to-DataFrame operators (parsing, reports,
  reconciliation, state, documents, audits, sessions, sketches, learning).
* ``logrules.streaming``: Structured Streaming jobs built on the operators.
* ``logrules.plans``: ready-made jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
