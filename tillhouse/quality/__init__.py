"""Data quality audits of source errors, cleaning corrections and unresolved issues."""
