"""Named jobs over a folder of retail CDC tables, each a function of (spark, tables_dir)."""
