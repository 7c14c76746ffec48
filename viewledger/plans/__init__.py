"""The jobs of the daily pipeline: ingest, catalog refresh, enriched load and report publishing."""
