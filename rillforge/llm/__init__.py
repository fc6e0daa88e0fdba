"""Training corpus preparation: filtering, deduplication, decontamination and mixing."""
