"""Reading and writing keyed log tables and the schema registry."""
