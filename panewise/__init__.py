"""Batch and streaming sliding-window metrics for translation events on Spark."""
