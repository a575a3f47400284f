"""The plant's jobs and reports, composed from the operators and grouped by input source.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Those that write files or
persist state also accept `out_dir`; if it is omitted, they run from a clean state in the
shared folder.
"""
