"""Named jobs of ``(spark, dataset_root)`` wiring operators to stored tables."""
