"""Batch inference over tables with user-supplied models, such as text encoders or vision models."""
