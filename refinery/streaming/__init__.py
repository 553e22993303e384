"""Incremental silver from landed files with Structured Streaming (``incremental``)."""
