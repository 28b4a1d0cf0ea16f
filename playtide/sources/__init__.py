"""Data sources. Readers never infer schemas from the data."""
