"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output folder. The checkpoint is stored
in that folder, so restarting a job with the same folder resumes it. Functions that take
``(spark, data_dir)`` stream a stored table through a job to completion and return its output.
"""
