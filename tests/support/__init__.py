"""Test data, pure-Python reference implementations of the rules, and comparison helpers."""
