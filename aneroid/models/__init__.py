"""Models trained on readings from all weather stations."""
