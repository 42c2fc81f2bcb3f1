"""Structured Streaming jobs: new landed files and arriving visit and sales records."""
