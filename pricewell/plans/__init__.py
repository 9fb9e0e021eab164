"""End-to-end jobs. Every public job takes ``(spark, tables_dir)`` plus keyword parameters."""
