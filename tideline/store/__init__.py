"""State persisted between job runs: store tables, upserted tables and request outcomes."""
