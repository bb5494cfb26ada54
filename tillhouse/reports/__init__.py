"""The nine standard dashboard reports. Metrics are computed exactly and rounded to cents."""
