"""Film ratings pipeline: file ingestion, catalog table, average item ratings and favourites."""
