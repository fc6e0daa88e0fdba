"""Smart-home devices: batch ingest, cumulative retraining, scoring and segment reports."""
