"""Multi-step jobs and the ``(spark, data_dir)`` entry point of every query."""
