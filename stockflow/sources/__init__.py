"""Schemas, readers for stored tables and landed files, and the snapshot writer."""
