"""End-to-end jobs over the trial tables: load, frequencies, comparison, subset, ingestion."""
