"""Scans, landed-file parsing, checksums and the stored tables of the warehouse."""
