"""Spark jobs for classification, recommendation, clustering and dimensionality reduction."""
