"""Batch-keyed stores and the topic writer."""
