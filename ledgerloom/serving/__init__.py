"""Serving layer for precomputed documents, with key lookups, changed-since queries and pagination."""
