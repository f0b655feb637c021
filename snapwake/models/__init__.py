"""Lightweight models trained on a feed's own history."""
