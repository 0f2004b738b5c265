"""Column expressions shared by batch and streaming jobs. All are Spark built-ins."""
