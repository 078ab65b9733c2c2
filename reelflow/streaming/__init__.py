"""Streaming jobs: the viewing log prepared, counted and scored as it arrives.

Every job reads the log as a file stream in arrival order, runs with a checkpoint
so a stop and restart neither loses nor repeats rows, and keeps its table in a
folder the caller names.
"""
from reelflow.streaming.sessions import StreamingSessions

__all__ = [
    "StreamingSessions",
]
