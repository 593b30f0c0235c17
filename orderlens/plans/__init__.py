"""Jobs: ingest with quarantine, keyed merges, reporting tables and the growth report."""
