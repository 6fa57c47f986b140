"""Supervised models, principal component analysis and evaluation metrics."""
