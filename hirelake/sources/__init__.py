"""Data sources and storage: feeds, snapshot files, stored tables and scratch space."""
