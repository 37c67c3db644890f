"""millstream: Spark jobs for factory machine telemetry.

Readings flow from device polling and a sensor topic, through an ingest gate
that quarantines malformed messages, into a raw table partitioned by event
minute. A classifier labels every reading NORMAL, ALERT or CHECK by
configurable quality rules and stores it by status and hour. From there the
library computes hourly error rates per device, latest-value gauges, alert
messages and silence warnings, and it also counts words in text.

Every transform is a function from DataFrame to DataFrame, so the same code
runs in batch jobs and in Structured Streaming queries.
"""

from millstream.rules import QualityRules, DEFAULT_RULES, STRICT_RULES

__all__ = ["QualityRules", "DEFAULT_RULES", "STRICT_RULES"]
