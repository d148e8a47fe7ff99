"""Structured Streaming jobs. Each resumes from the checkpoint in its own folder on restart."""
