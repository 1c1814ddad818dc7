"""Jobs over the event tables of one folder. Each job takes ``(spark, folder)``, reads the
tables it needs from ``folder/<table>.parquet`` and returns a DataFrame of its result."""
