"""Change feeds, lead histories and CRM reporting on stock Apache Spark and Parquet."""
