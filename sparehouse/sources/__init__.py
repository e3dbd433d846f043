"""Data ingestion and storage: raw tables, delivered files, spreadsheets, external feeds and the warehouse."""
