"""Domain-specific jobs built from the library's generic components."""
