"""Structured Streaming jobs.

Each job processes all available input, then returns the stored result. When rerun with the same output
directory, it resumes from its checkpoint. Late data must always be included, so no job sets a watermark.
"""
