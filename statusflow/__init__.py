"""statusflow: Spark jobs that track the changing status of players across report
tables and event streams.

The library turns captured JSON and RSS payloads into typed tables, applies keyed
upserts of change batches, computes "latest" views and dashboard summaries over an
append-only injury-report table, and raises alerts when a watched player's status
changes.  Every job is a DataFrame plan; the module layout is:

``sources``    readers for stored tables and the payload parsers (JSON envelopes,
               RSS feeds, stream message bodies)
``functions``  column expressions (time conversions, tolerant integer casts, labels)
``operators``  reusable DataFrame -> DataFrame steps (latest-per-key, newest run,
               facet filters, change detection, keyed fold of change batches)
``plans``      the end-to-end jobs, one function per job
``streaming``  Structured Streaming jobs (landing stream messages, the alert rule)
``sinks``      table and file writers (replace, append, numbered change batches)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
