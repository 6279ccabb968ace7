"""Models trained on cleaned tracks."""
