"""Batch writers.  Each overwrites its target folder unless it says otherwise."""
