"""Structured Streaming versions of the lake runs: files are processed as they land, progress and
state live in checkpoints, and a restart resumes without losing or repeating rows."""
