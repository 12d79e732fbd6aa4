"""Ingest ERP captures, CRM exports and order folders into header, line and opportunity tables."""
