"""Incremental and streaming maintenance of the cleaned catalog and its yearly summary."""
