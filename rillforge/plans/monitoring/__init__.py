"""Data quality monitoring for topics, scoring requests and sources across all domains."""
