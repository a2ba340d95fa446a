"""Reading and writing: catalog and folder tables, delimited files, Parquet
trees, JDBC databases and exported ETL-mapping XML."""
