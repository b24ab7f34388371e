"""Structured Streaming jobs over the retail feeds.

Each job reads a folder of Parquet files as a stream (new files are new
data), keeps its progress and state in a checkpoint folder, and can be
stopped and restarted at any point without losing or repeating input.
"""
