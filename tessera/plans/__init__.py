"""Complete jobs over a folder of input tables, one function ``job(spark, base, ...)`` per job.

``base`` is the folder holding the tables (``<base>/<table>.parquet``). Jobs that write results
write them into a fresh run folder under the session's checkpoint folder (or into ``out`` when given)
and return the result as a DataFrame. Each module also holds, as SQL text, an independent
statement of what its jobs return, used to cross-check them in the test suite.
"""
