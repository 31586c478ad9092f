"""Streaming rollups of the observation feed."""
