"""flowlake: daily broker-branch trading flows as Spark DataFrame jobs.

The package turns landed ranking pages, broker directories, processed CSV
rows and institutional-investor replies into typed, de-duplicated tables,
loads them idempotently in batch or with Structured Streaming, and plans
which trading days still need work.

Layout:

* ``sources``   readers that turn stored inputs into typed DataFrames
* ``functions`` column expressions and the Arrow UDFs that decode page bytes
  and split the HTML into tables
* ``operators`` DataFrame-to-DataFrame transformations
* ``sinks``     Parquet and CSV writers (partitioned, read back with their schema)
* ``plans``     ready-made jobs over a folder of input tables
* ``streaming`` Structured Streaming versions of the incremental loads
* ``schemas``   fixed schemas and keys; ``sql`` DuckDB statements used by the tests
"""

__version__ = "0.1.0"
