"""End-to-end batch jobs and reports.  Each job is ``(spark, tables_dir, ...) -> DataFrame``
where ``tables_dir`` holds the input tables as ``<name>.parquet``."""
