"""End-to-end queries.  Each takes (spark, data_folder) and returns a DataFrame.

``data_folder`` holds the input tables as ``<name>.parquet``.  Jobs that
publish files write them to a fresh run folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
