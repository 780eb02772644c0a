"""Jobs over the input tables. Each job is a function of ``(spark, tables_dir)``
returning a DataFrame; the DataFrame-level building blocks sit beside them."""
