"""Clustering, cluster evaluation and layouts for visualisation."""
