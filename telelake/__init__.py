"""telelake: a Spark-native lake for host and network security telemetry.

Raw JSON-lines logs landed by host sensors (network flows, DNS, HTTP, TLS,
process launches, file access and socket calls) are validated, typed,
correlated with interval, as-of and point-in-time lineage joins, written as
date-partitioned event tables in the OCSF layout, scanned by detection rules
and summarised by reports. Every step is a DataFrame transformation, so the
same code runs on one host's logs or a fleet's.
"""

__all__ = ["session"]
