"""Ready-made batch jobs. Every job function takes (spark, tables_dir)."""
