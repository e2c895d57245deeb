"""Structured Streaming versions of preparation, lap timing and ghost scoring.

Readings arrive in arrival (``received_at``) order.  The watermark is the
latest arrival time seen; a reading more than ``LATE_AFTER_S`` seconds after
its own timestamp is late and is diverted to the quarantine instead of being
used.  Every query writes to a Parquet table with its own checkpoint, so a
restart resumes exactly where it stopped.
"""
