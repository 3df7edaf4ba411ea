"""Jobs of ``(spark, tables_dir)``: each reads the input tables under ``tables_dir`` and returns a DataFrame.

Jobs that write take their output location from the session's shared folder
(``spark.checkpoint.dir``) unless the caller passes one.
"""
