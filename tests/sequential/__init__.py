"""Plain-Python sequential computations used to check the Spark jobs."""
