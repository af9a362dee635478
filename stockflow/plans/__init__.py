"""Runnable jobs: each public function takes (spark, state_dir, ...) and returns a DataFrame.

``state_dir`` is a folder holding the stored tables and landed feeds as
``<name>.parquet``; nothing here assumes a particular folder.
"""
