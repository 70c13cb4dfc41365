"""Structured Streaming jobs: the log job, the file collector and engine-native forms."""
