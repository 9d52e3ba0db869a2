"""eventide: event-log analytics on Spark.

DataFrame operators that turn raw message feeds (delimited, JSON and
key-value payloads), landed text files and numeric point lines into typed
tables, and the batch and Structured Streaming jobs built from them: page
popularity leaderboards, click counters, order formulas, word counts,
message relays and k-means clustering.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark SQL expressions, so the same code runs on a table and on a stream and
stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
