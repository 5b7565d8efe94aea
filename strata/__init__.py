"""strata: Spark jobs that load operational resident data into raw, bronze and silver tables.

The package is organised by role:

* ``strata.sources``   - readers for document collections, message topics, tagged dumps,
  relational tables and the layered tables this package writes.
* ``strata.functions`` - column expressions (flag parsing, date rules, text normalisation).
* ``strata.operators`` - ``DataFrame -> DataFrame`` steps (change decoding, latest-per-key,
  merges, dump flattening, sensor cleaning, graph grouping).
* ``strata.plans``     - end-to-end batch jobs and reports, each ``(spark, tables_dir) -> DataFrame``.
* ``strata.streaming`` - Structured Streaming jobs with checkpoints.
"""
