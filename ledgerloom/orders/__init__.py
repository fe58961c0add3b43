"""Sales order pipeline: JSON request ingestion, staging, and export of ERP import files."""
