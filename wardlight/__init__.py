"""Hospital admissions analytics on Apache Spark, from CSV ingestion to dashboard metrics."""
