"""Structured Streaming jobs for incoming trip files.

Trips can arrive months late and must not be dropped, so no job sets a watermark. Each job takes a stream
from `read_file_stream`, an output path and a checkpoint location, and returns the started query. When
restarted with the same two paths, it resumes from the checkpoint without data loss or duplicates.
"""
