"""End-to-end jobs over a folder of tables.  Each job takes (spark, folder) and returns a DataFrame."""
