"""Readers for folders of text files and WARC/WET archives."""
