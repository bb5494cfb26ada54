"""Retail sales warehouse on Spark: from raw point-of-sale data to audited tables and reports."""
