"""Structured Streaming jobs that incrementally update tables from live input.

Each job stores its checkpoint and tables in one folder and resumes from there. No job sets a
watermark, so late data is never dropped and the final tables are independent of micro-batch
boundaries and restarts.
"""
