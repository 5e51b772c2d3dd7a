"""tidemark: change-data-capture decoding, stream joins and dimension enrichment on Spark.

The library turns raw message-log records (Kafka's record schema: key, value,
topic, partition, offset, timestamp, timestampType) holding JSON change
records into typed tables, joins them (inner, outer, interval and dimension
joins), and runs the same operators as checkpointed Structured Streaming
queries. Every operator is a function from DataFrames to a DataFrame and
accepts batch or streaming input unless its docstring says otherwise.
"""

__version__ = "0.1.0"
