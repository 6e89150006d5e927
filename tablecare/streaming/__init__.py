"""Structured Streaming versions of the cleaning jobs and of the running audits.

Every query keeps its progress in a checkpoint folder, so a stop and restart
resumes at the first unprocessed file: file sinks commit each micro-batch once, and
stateful queries keep their state (deduplication keys, running counts) in the
checkpoint as well.
"""

from tablecare.streaming.queries import (
    read_register_stream,
    start_chronology_alerts,
    start_clean_downtime,
    start_dedupe_production,
    start_quality_counts,
    read_latest_snapshot,
)

__all__ = [
    "read_latest_snapshot",
    "read_register_stream",
    "start_chronology_alerts",
    "start_clean_downtime",
    "start_dedupe_production",
    "start_quality_counts",
]
