"""End-to-end batch jobs. Each takes a SparkSession, an input directory, an output directory and parameters."""
