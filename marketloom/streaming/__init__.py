"""Structured Streaming jobs. Each job maintains one checkpoint per sink and resumes from it on restart."""
