"""DataFrame -> DataFrame operators: staging, star schema, history, marts,
reports, quality checks and ingest steps."""
