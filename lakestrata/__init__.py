"""lakestrata: layered (bronze, silver, gold) batch and streaming jobs on Apache Spark.

The package is organised by role:

* ``sources``   - reading raw inputs: parquet tables, stored tables, CSV seed lines and files
* ``functions`` - column expressions (money, dates, CSV fields)
* ``operators`` - DataFrame transforms: staging, joins, aggregates, data checks, statistics
* ``sinks``     - table creation, safe writes, layouts and compaction on plain Parquet tables
* ``plans``     - end-to-end jobs: trips refresh, shop refresh, incremental merges, task runner
* ``streaming`` - Structured Streaming versions of the ingest and merge jobs
* ``jobs``      - one entry point per job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
