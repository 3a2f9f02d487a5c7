"""Table storage as Parquet folders on any file system that Spark supports."""
