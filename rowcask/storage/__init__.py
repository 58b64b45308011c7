"""Storage for results: folders and Parquet tables on any Hadoop file system."""
