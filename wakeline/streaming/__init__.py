"""Structured Streaming jobs for the live feed. All can be stopped and resumed at any point."""
