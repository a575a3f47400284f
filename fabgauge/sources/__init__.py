"""Readers for landed tables and file directories, and decoders for raw file content."""
