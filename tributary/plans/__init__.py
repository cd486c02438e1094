"""Ingest jobs, job-request resolution and lineage."""
