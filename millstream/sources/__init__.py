"""Readers: stored tables, topics, device polling, snapshots and text files."""
