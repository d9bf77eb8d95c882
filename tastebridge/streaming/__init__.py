"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its checkpoint and tables in one ``folder``. Restarting on the same folder resumes the job
with exactly-once semantics. Late events are never dropped, so no job uses a watermark. Without a trigger
``interval``, a job processes all available data and stops; with one, such as ``"1 minute"``, it keeps
running.
"""
