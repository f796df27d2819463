"""Writers for tables, topics, databases and search indexes."""
