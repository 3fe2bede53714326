"""Jobs over a folder of Parquet tables, one function per job: ``(spark, data_dir, **params) -> DataFrame``."""
