"""Incremental jobs: streams over arriving files and stored-table merges."""
