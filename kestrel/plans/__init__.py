"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, reads the named tables under ``data_dir``
and returns the job's result as a DataFrame. Jobs that write (tables, exports, checkpoints) do so
in a new folder below the shared folder of the session (``spark.checkpoint.dir``).

Modules keep beside each job a DuckDB statement over the same tables that states what the job
returns; the tests compare the two.
"""
