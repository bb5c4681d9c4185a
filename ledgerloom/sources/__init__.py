"""Readers for the billing tables and for raw ingest requests."""
