"""Spark jobs for GenAI audit-log ingestion and security analytics.

The package turns raw feed tables (activity and audit records, chat details,
conversation log lines, OpenTelemetry exports, the warehouse message table and
poller run records) into one deduplicated event model, and runs the security
queries, detections and feed-health checks over it with the DataFrame API.

Layout:

* ``sources``   -- readers and per-feed adapters that turn raw tables into events
* ``functions`` -- column-expression helpers (time parsing, JSON, IPs, constants)
* ``operators`` -- reusable DataFrame operators (normalize, deduplicate, envelopes,
  routing attributes, telemetry scrubbing, joins, packing)
* ``plans``     -- the analytical queries, detections and health checks
* ``sinks``     -- writers for landing objects, messages and partitioned tables
* ``streaming`` -- Structured Streaming ingest and continuous detections
"""

__version__ = "0.1.0"
