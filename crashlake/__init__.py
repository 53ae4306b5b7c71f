"""crashlake: road-incident and weather analytics on Spark.

The package turns landed incident reports, hourly weather readings and
dated lookup snapshots into a clean, deduplicated and enriched incident
table, and from there into business reports and data-quality checks.

Layout:

* ``functions``  column expressions: label normalisation and strict parsers.
* ``operators``  generic DataFrame operators: deduplication, lookup and band
  joins, grouped counts, ordering.
* ``sources``    readers and writers: snapshots, CSV landing, parquet tables,
  the weather archive and the SQL catalog.
* ``plans``      the domain layer: cleaning, weather roll-up, lookups,
  enrichment, reports, quality checks and the trusted build.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       one ``(spark, data_dir)`` entry point per published job.
"""

__version__ = "0.1.0"
