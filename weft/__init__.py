"""weft: log, text and event-stream analytics on Spark DataFrames.

The package turns raw lines (URLs, pipe-separated access logs, IP range
tables, JSON exports, Kafka records) into typed tables and answers the
questions asked of them: who is visited most per subject, how many hits fall
in each province, how often each word occurs, and the same questions over
streams with checkpointed recovery.

Layout:
  functions/  column expressions (URL fields, IPv4 folding, tokenizing, JSON)
  operators/  reusable DataFrame operators (ranking, range lookup, sketches)
  sources/    readers and writers (tables, text, JSON, JDBC, Kafka, sockets)
  plans/      batch jobs built from the pieces above
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
