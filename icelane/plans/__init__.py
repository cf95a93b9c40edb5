"""Jobs and reports. Each is a function that takes a SparkSession and a table source."""
