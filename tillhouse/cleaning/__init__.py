"""Clean raw text lines into one typed, reconciled and flagged row per transaction."""
