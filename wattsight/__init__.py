"""wattsight: building-energy and predictive-maintenance analytics on Apache Spark.

The library turns stored meter readings, equipment sensor records and the
requests that change them into report tables: consumption profiles, z-score
anomalies, recommendation rules, asset health scores, maintenance alerts and
the random-forest models behind consumption and failure predictions.

Every report is a DataFrame -> DataFrame function computed for all facilities
at once, so it is planned by Catalyst and runs distributed.

Layout:

* ``functions``  column expressions (rounding, calendar features, parsing).
* ``sources``    readers with explicit schemas and idempotent sinks.
* ``operators``  the report operators over DataFrames.
* ``models``     MLlib training, scoring and evaluation.
* ``plans``      jobs of ``(spark, tables_dir)`` that read the stored tables
                 and run one report each.
* ``streaming``  Structured Streaming ingest of client requests.
"""

__version__ = "0.1.0"
