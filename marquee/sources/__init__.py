"""Readers and writers: raw catalog feeds, workbook folders, stored tables, CSV and datasets."""
