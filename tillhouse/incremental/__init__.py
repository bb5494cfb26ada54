"""Incrementally update tables from the till feed without reprocessing or rewriting history."""
