"""ERP data sources: Parquet extracts, catalog tables, the ERP database and the order inbox."""
