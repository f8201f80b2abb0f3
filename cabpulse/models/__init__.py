"""Baseline traffic models trained on the trip files."""
