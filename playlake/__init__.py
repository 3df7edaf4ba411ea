"""playlake: turn a music service's activity logs and song catalogue into analysis-ready tables with Spark.

The package is organised by kind of work:

* ``functions`` - column expressions (parsing, time parts, keys, text widths);
* ``sources``   - readers for the raw inputs and the staging steps that type them;
* ``operators`` - DataFrame -> DataFrame building blocks (filters, merges, joins, checks, sketches);
* ``sinks``     - writers (quoted CSV, partitioned Parquet, keyed layouts, JDBC);
* ``plans``     - jobs of ``(spark, tables_dir)`` that compose the above into loads and reports;
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
