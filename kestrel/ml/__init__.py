"""Spark ML pipelines, splits and evaluation."""
