"""Reading and writing tables: Parquet folders, catalog tables, CSV folders and ZIP archives."""
