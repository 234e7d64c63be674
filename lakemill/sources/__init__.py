"""Readers, writers, catalog registration, incremental ingest and JDBC connectors."""
