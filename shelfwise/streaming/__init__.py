"""Structured Streaming jobs over the append-only inputs.

Every job reads its source as a file stream with a fixed schema, keeps its
progress in a checkpoint folder and writes to an idempotent sink, so a job
stopped at any point and restarted from the same checkpoint neither loses nor
repeats input. ``run_available`` processes what is available and stops, which
suits scheduled runs.
"""
