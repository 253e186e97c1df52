"""civicflow: declarative batch pipelines for periodic population-count deliveries on Spark.

The library reads yearly file drops, derives columns and filters rows with Spark SQL
expressions, publishes latest and historical file outputs, maintains Parquet tables by
append, overwrite, deduplicated upsert and Z-order compaction, and runs data checks and
population statistics over the delivered counts. Every operation is a DataFrame job; the
caller owns the SparkSession.
"""

__version__ = "0.1.0"
