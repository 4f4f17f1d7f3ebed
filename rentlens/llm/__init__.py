"""Text-corpus operators: de-duplication, mixing, quality, safety scans, markup and tokens."""
