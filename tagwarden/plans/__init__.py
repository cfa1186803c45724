"""One function per job: ``(spark, base_dir) -> DataFrame`` over the service's tables."""
