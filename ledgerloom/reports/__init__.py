"""Reports and control checks on the ERP tables. Each takes a SparkSession and a source and returns a DataFrame."""
