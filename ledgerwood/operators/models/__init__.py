"""Models of buyers and borrowers, fitted and scored with Spark aggregates and joins."""
