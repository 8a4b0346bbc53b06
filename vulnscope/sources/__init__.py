"""Readers of landed exports and the history store."""
