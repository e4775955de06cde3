"""Declared schemas, table folders, versioned table store, CSV extracts and
the spreadsheet workbook reader."""
