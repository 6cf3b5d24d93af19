"""Structured Streaming jobs: applying landed export lines to the submission table as they arrive."""
