"""Structured Streaming jobs. Each processes all available files and stops; the next run resumes from its checkpoint."""
