"""Structured Streaming jobs. Each keeps a checkpoint next to its output tables and resumes from it on restart."""
