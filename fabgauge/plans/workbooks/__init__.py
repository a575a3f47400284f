"""Jobs and reports that read the file share listing and workbook cells."""
