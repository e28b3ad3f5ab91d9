"""Column expressions shared by all jobs. They take column names and run in the JVM, without Python UDFs."""
