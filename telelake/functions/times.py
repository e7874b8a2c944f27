"""Event time: the first present time key, its unit, and boot-time rebasing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telelake.functions.fields import as_double, member

# Time keys in priority order with the divisor that turns them into seconds.
TIME_KEYS = [
    ("ts", 1.0), ("timestamp", 1.0), ("time", 1.0), ("event_time", 1.0),
    ("time_s", 1.0), ("timestamp_s", 1.0),
    ("time_ms", 1000.0), ("timestamp_ms", 1000.0),
    ("time_ns", 1e9), ("timestamp_ns", 1e9),
]
TIME_KEY_NAMES = [k for k, _ in TIME_KEYS]

# 2000-01-01T00:00:00Z: eBPF times below it count from the host's boot.
EPOCH_FLOOR = 946684800.0

MS_PER_DAY = 86400000


def time_key(v: Column) -> Column:
    """Name of the first time key present in the record (JSON null counts as present)."""
    return F.coalesce(*[F.when(member(v, k).isNotNull(), F.lit(k)) for k, _ in TIME_KEYS])


def raw_seconds(v: Column) -> Column:
    """Seconds from the first present time key; NULL when that value is null or not a number."""
    expr = None
    for key, divisor in TIME_KEYS:
        x = member(v, key)
        value = as_double(x) if divisor == 1.0 else as_double(x) / F.lit(divisor)
        expr = F.when(x.isNotNull(), value) if expr is None else expr.when(x.isNotNull(), value)
    return expr


def time_value(v: Column) -> Column:
    """Value of the first present time key; JSON null stays a (variant) null, not SQL NULL."""
    return F.coalesce(*[member(v, k) for k, _ in TIME_KEYS])


def time_divisor(key: Column) -> Column:
    """Divisor turning a time key's unit into seconds."""
    expr = None
    for k, divisor in TIME_KEYS:
        if divisor == 1.0:
            continue
        expr = F.when(key == F.lit(k), F.lit(divisor)) if expr is None else expr.when(key == F.lit(k), F.lit(divisor))
    return expr.otherwise(F.lit(1.0))


def ts_seconds(v: Column) -> Column:
    """Seconds from ``ts`` only (flow records)."""
    return as_double(member(v, "ts"))


def needs_rebase(seconds: Column, boot_time: Column) -> Column:
    return ((seconds < F.lit(EPOCH_FLOOR)) & boot_time.isNotNull()
            & (seconds + boot_time >= F.lit(EPOCH_FLOOR)))


def rebased(seconds: Column, boot_time: Column) -> Column:
    """Boot-relative seconds moved to the epoch when the host's boot time is known."""
    return F.when(needs_rebase(seconds, boot_time), seconds + boot_time).otherwise(seconds)


def to_millis(seconds: Column) -> Column:
    """Epoch milliseconds: the double product truncated toward zero."""
    return (seconds * F.lit(1000.0)).try_cast("bigint")


def utc_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).cast("int"))
