"""Feature encoding, training, evaluation, storage and scoring of MLlib models."""
