"""martkit: warehouse jobs for an online shop, written as Spark DataFrame plans.

The package profiles and checks source tables, holds back loads that fail
their checks, migrates a legacy wide shipping table into facts and
dimensions, ingests landed CSV files, API responses and database tables,
refreshes reporting marts incrementally, and scores customers by recency,
frequency and monetary value (RFM).

Layout:

* ``functions``  -- column expressions (text cleaning, phone and e-mail rules,
  compound-text splitting, surrogate keys).
* ``operators``  -- reusable DataFrame operators (latest row per key,
  skew-safe ordered scans and equal-count scoring, data-quality checks,
  reconciliation, connected components, sessionization, heavy hitters,
  incremental upserts).
* ``sources``    -- readers and writers (typed scans, JDBC, landed text files,
  HTTP, partitioned table writes).
* ``plans``      -- the shop's jobs, each a function of ``(spark, source_dir)``
  that reads the source tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming jobs with checkpointed, replayable sinks.
"""

__version__ = "0.1.0"
