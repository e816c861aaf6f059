"""Route files as text, and the Parquet tables of a data set."""
