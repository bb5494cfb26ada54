"""Approximate queries on mergeable sketches, trading a small, known error for much lower cost."""
