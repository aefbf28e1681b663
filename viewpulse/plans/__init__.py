"""End-to-end jobs over a folder of source tables."""
