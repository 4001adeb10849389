"""staylens: short-stay rental analytics on Spark DataFrames, Spark ML and Structured Streaming.

Subpackages:
  functions  column expressions (prices, dates, tokens, message formats, HTML links)
  operators  DataFrame → DataFrame steps (current listings, metrics, sentiment, recommendations …)
  sources    table readers, delimited text, the metrics table, versioned catalogue tables
  plans      the jobs, each runnable as ``job(spark, data_dir)``
  streaming  request-topic streams: de-duplication, quarantine, replies, routing
"""

__version__ = "0.1.0"
