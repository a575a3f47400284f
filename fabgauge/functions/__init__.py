"""Column expressions. Arguments are columns or column names, as in `pyspark.sql.functions`."""
