"""Jobs and reports, grouped by domain.

Each module defines reusable functions that operate on DataFrames and a `Lake`, followed by its named
queries. A named query takes `(spark, data_dir)`, reads its input tables from that directory, and writes
any output to a new lake in the session's shared directory.
"""
