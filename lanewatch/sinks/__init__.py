"""Writers for Parquet tables, CSV and load files, XML files and relational databases."""
