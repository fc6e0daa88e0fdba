"""City traffic: batch ingestion, profiling, validation, and random forest training and scoring."""
