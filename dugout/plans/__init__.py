"""Runs that read and write storage: the ingest run and the warehouse build."""
