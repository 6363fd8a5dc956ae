"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, which also holds its checkpoints. When
restarted on the same folder, it resumes without losing or duplicating rows. With a trigger
``interval`` such as '1 minute' it keeps running; otherwise it processes available data and stops.
"""
