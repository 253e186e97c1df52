"""Ready-to-run jobs over a deployment's tables, each a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs return lazy DataFrames
except where they write outputs, in which case they write below the session's shared work
folder (``spark.checkpoint.dir``) and return the outputs read back.
"""
