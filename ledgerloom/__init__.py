"""Spark jobs for ERP data: payables feeds, order intake and export, reports, models and streams."""

from ledgerloom.session import build_session
from ledgerloom.sources.tables import ErpTables, open_tables

__all__ = ["ErpTables", "build_session", "open_tables"]
