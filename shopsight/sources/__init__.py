"""Readers, writers and storage formats at the edges of the jobs."""
