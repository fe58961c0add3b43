"""ERP records published as nested JSON documents for payables, purchasing and sales systems.

Each module contains the DataFrame transformations for one feed and the jobs built on them. A ``*_feed`` job writes the
full documents and returns a compact, typed view of its output.
"""
