"""Structured Streaming versions of the feed jobs.

Landed files are read with the file stream source; progress lives in the
query's checkpoint folder, and every sink is idempotent per micro-batch, so a
query stopped at any point and restarted neither loses nor repeats a line.
"""
