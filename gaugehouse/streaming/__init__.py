"""Structured Streaming jobs. Each stores its output and checkpoint under one directory."""
