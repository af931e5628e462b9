"""Jobs over a folder of Parquet tables: each reads, composes operators, returns a DataFrame."""
