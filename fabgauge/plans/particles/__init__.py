"""Jobs and reports for cleanroom particle counter data."""
