"""clinlake: a Spark-native clinical ELT library.

It turns provider batches of FHIR JSON bundles into a landing zone, evolving
raw tables, OMOP-style person / condition / concept tables and reporting
marts, with a batch ledger that makes every stage resumable.  Every step is
a DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Sub-packages:

* ``functions`` - column expressions (JSON, dates, codes).
* ``sources``   - readers and writers (source files, landing zone,
  vocabulary, raw tables, published tables).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the clinical models, marts, ingest and warehouse jobs.
* ``streaming`` - Structured Streaming versions of the ingest.
* ``jobs``      - one entry point per job, taking a directory of input tables.
"""

__all__ = ["session"]
