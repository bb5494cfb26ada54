"""Models that support promotion, inventory and retention decisions."""
