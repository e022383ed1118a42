"""orderlake: batch and streaming analytics for retail order data on Apache Spark.

Sub-packages:

* ``sources``   – table folders, CSV files and delivered CSV lines, folder listings
* ``sinks``     – publishing targets (JDBC schemas, Parquet folders) and CSV export
* ``operators`` – reusable DataFrame operators: caps, export history, joins, sketches,
  graph components
* ``functions`` – column expressions (money sums, status cleaning, CSV field splitting)
* ``plans``     – the reports, analyses, data-quality checks and load jobs
* ``streaming`` – Structured Streaming versions of the reports and ingest jobs
"""

__version__ = "0.1.0"
