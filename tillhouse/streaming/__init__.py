"""Live tables built from the POS feed. They accept arbitrarily late data, so use no watermarks."""
