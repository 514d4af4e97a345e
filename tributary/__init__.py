"""tributary: batch and streaming data pipelines on Spark.

Operators are plain functions from DataFrame to DataFrame, so they compose with
``DataFrame.transform`` and run unchanged on batch or streaming input where the
operation is stateless.  Sub-packages:

* ``sources``   - readers and writers (text, CSV, record files, topics, tables, services)
* ``functions`` - column expressions (string rules, JSON/XML documents, binary records)
* ``operators`` - row, join, aggregate, ranking and event-time window operators
* ``streaming`` - Structured Streaming runners, lateness and per-key state
* ``plans``     - ready-made jobs for the customer, ledger, account, activity,
  prose, salary and document workloads
"""

__version__ = "0.1.0"
