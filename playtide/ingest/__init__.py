"""Ingestion of the four feeds into daily datasets, and maintenance of those datasets."""
