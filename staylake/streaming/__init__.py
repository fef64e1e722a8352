"""Structured Streaming jobs that keep bronze, silver, quarantine and gold current."""
