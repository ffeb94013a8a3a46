"""Output storage: the shared working directory, published datasets and tables partitioned by day."""
