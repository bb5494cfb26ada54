"""Batch jobs. Each reads stored tables, overwrites its own outputs, and can run independently."""
