"""Bronze, silver and gold layers for raw tabular records, built on Spark DataFrames."""
