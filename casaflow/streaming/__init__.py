"""Structured Streaming jobs.

Each job takes input streams, output locations and a checkpoint, and returns the started query. Watermarks are
disabled by default because late rows must not be dropped. All jobs resume from their checkpoint without
losing or duplicating output.
"""
