"""tidewater: developer-activity analytics on Apache Spark.

Hourly archives of JSON activity events are loaded into a raw *bronze*
table, refined into ten typed, de-duplicated *silver* tables and rolled up
into reports.  Every transform is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch backfills and Structured Streaming
micro-batches.

Sub-packages:

* ``functions`` - column expressions: JSON field extraction, time helpers.
* ``sources``   - readers and writers for raw lines, landed files and tables.
* ``operators`` - reusable building blocks: parsing, refinement,
  first-copy de-duplication, skew-safe ranking.
* ``plans``     - the reports and audits, one function per output table.
* ``streaming`` - incremental jobs with checkpoints.
"""

__all__ = ["schemas"]
