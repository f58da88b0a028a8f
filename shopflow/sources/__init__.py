"""Readers and writers at the edges of the jobs: landed tables and topic directories."""
