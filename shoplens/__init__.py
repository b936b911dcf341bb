"""shoplens: event analytics for an online shop on Apache Spark.

The package turns raw shop events (product views, web access logs, app
marketing events, ad clicks, logins, orders and payment receipts) into the
reports a shop's data team runs every day: sliding-window rankings, page
views and unique visitors, click-fraud capping, failed-login detection and
order-payment checks.

Layout:

* ``functions``  column expressions (time arithmetic, strict parsing, hashing,
  text rendering) that stay inside Spark's code-generated JVM path.
* ``sources``    typed readers for the stored tables and raw text lines, with
  quarantine of rows that do not parse.
* ``operators``  reusable DataFrame building blocks: sliding-window counts,
  top-n ranking, keyed prefix scans, per-group caps, sketches.
* ``plans``      the jobs themselves, one function per report, each taking a
  ``SparkSession`` and the folder that holds the tables.
* ``streaming``  Structured Streaming forms of the jobs, restartable from a
  checkpoint.
"""

__version__ = "0.1.0"
