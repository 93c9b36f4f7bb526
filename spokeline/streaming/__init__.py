"""Structured Streaming jobs: consumers, replays, running reports and incremental ingest.

Every job takes its output and checkpoint folders as arguments; a restart
with the same checkpoint resumes where the previous run stopped.
"""
