"""kiln: batch and streaming analytics on Spark DataFrames.

It covers these workloads:
word counting over text files, dictionary-based review sentiment, warehouse
tables (partitioned, bucketed, external), change-log resolution for versioned
wide-column cells, and clickstream pipelines with windows, joins and state.

Layout:
    sources/    readers for tables, text, CSV, word lists, files and JDBC
    sinks/      text, CSV and JSON writers with the layouts the jobs need
    functions/  column expressions (tokenising, strict casts, log fields)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end queries taking (spark, data_folder)
    streaming/  Structured Streaming sources, sinks and jobs
"""

__version__ = "0.1.0"
