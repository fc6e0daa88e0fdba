"""Disease reports: Bronze, Silver and Gold layers, dashboard tables and burden models."""
