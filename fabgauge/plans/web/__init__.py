"""Text jobs that build news digests and bibliographies from stored pages and API responses."""
