"""Streaming versions of the jobs and the changelog sink."""
