"""Structured Streaming jobs that resume from their checkpoints and never drop late data.

Every job accepts a trigger interval, ``every``. If omitted, the job processes the available data and
exits, which suits scheduled runs. With an interval such as ``"1 minute"``, it runs until stopped.
"""
