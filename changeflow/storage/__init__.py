"""Mirrored tables kept as ordinary catalog tables over Parquet: change log, state, history, views."""
