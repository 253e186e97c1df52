"""Writers: file outputs in any Spark format and Parquet tables with append, overwrite,
upsert and compaction."""
