"""Structured Streaming: continuous ingest and continuous detections."""
