"""kestrel: PySpark analytics jobs for parking tickets, an order topic, keyed tables and text.

Every job is a DataFrame transformation built from Spark's own operators, so Catalyst prunes
columns, pushes filters into the scans and plans partial aggregation before every shuffle.

Layout:

* ``functions``  column expressions shared by the jobs (strict integers, tokens, time bins).
* ``sources``    readers and writers: delimited text, month-partitioned ORC, CSV/JSON/text
                 exports, JDBC and the order topic.
* ``operators``  DataFrame-to-DataFrame transformations, one module per domain.
* ``streaming``  Structured Streaming jobs and their sinks.
* ``plans``      ready-to-run jobs of ``(spark, data_dir)`` that read the named tables.
"""

__version__ = "0.1.0"
