"""Ingest the paginated API into bronze: download pages, validate them and write batches."""
