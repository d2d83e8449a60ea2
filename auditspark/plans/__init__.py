"""Analytical queries, detections and feed-health checks over events."""
