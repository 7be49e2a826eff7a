"""Schema definitions and Spark table readers and writers."""
