"""Latency analytics over JSON service logs, built on Spark DataFrames.

The package turns raw log lines (API call logs, request-timing records from a
message topic, a sharded stream or a watched folder) into typed records, and
reports slow-call shares per application and API and request counts with mean
elapsed time per host over sliding windows.  Batch jobs and Structured
Streaming jobs share the same column operators.

Layout:

* ``functions``  - column expressions: strict JSON objects, typed fields, URL
  hosts, UTF-8 repair, report text.
* ``operators``  - DataFrame operators: line and record validation, typed
  records, aggregations, windows, error policy.
* ``sources``    - readers for log files, watched folders, message topics,
  shard streams and staged tables.
* ``plans``      - end-to-end batch jobs.
* ``streaming``  - end-to-end streaming jobs, checkpointed and resumable.
"""

from loglatency.session import configure_session

__all__ = ["configure_session"]
