"""Batch jobs that ingest supplier files and keep the warehouse tables up to date."""
