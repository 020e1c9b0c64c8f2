"""Publishing built tables: Parquet, SQL views and relational export."""
