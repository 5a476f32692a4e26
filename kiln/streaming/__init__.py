"""Structured Streaming sources, sinks and jobs.

Sources are file-based topics (a folder that collectors keep adding files
to) or, where the connector is installed, Kafka topics.  Every sink keeps
its progress in a checkpoint folder, so a stopped query resumes from the
last committed batch without losing or repeating messages.
"""
