"""Jobs and reports for workbooks and CSV files delivered as raw bytes."""
