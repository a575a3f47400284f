"""Structured Streaming jobs that process files incrementally as they arrive.

Each `start_...` function takes a streaming DataFrame and returns the running query. The
corresponding job runs that query over the unprocessed input in several micro-batches, waits until
it has caught up, and returns the cumulative result. `feeds` and `arrivals` provide the sources,
and `watermarks` keeps state bounded without dropping late rows.
"""
