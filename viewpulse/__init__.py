"""viewpulse: media engagement analytics on Apache Spark.

The package turns raw app events (JSON payload text), a content catalogue
(CSV) and talent rosters (HTML pages) into an engagement mart, and computes
the dashboard's cleaning, data-quality, KPI, breakdown, ranking, trend and
insight tables from it.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans, prunes and
distributes all of the work.

Subpackages
-----------
functions   Column expressions: JSON payload access, timestamp parsing, text formats.
sources     Readers and writers: event payloads, dump files, CSV, HTML rosters, objects, tables.
operators   Staging, the mart, cleaning, dashboard reports, insights, data quality.
plans       End-to-end jobs over table folders (load, report, export, incremental merge).
streaming   Structured Streaming jobs (event ingest, live mart, daily views).
"""

__version__ = "0.1.0"
