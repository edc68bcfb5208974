"""cardwatch: fraud analytics for card payments on Apache Spark.

The library profiles payment tables, prepares imbalanced training data,
trains and evaluates a random-forest fraud model, scores payments in batch,
per request or as a stream of topic messages, and watches dropped files for
distribution drift.  Every job is a DataFrame plan; see README.md.

Layout:

- ``sources``   readers and writers (Parquet tables, CSV drops, topics, JDBC)
- ``functions`` column expressions (time text, JSON envelopes, p-values)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs of ``(spark, data_dir)`` over the stored tables
- ``streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
