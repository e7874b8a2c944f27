"""File activity: operation names and the access set decoded from open flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telelake.functions.fields import as_long, is_number, is_string, strip

# Syscall and tool names that mean the same file operation.
OPEN_NAMES = ["open", "openat"]
DELETE_NAMES = ["delete", "unlink", "unlinkat", "remove"]
RENAME_NAMES = ["rename", "renameat", "renameat2", "move"]

# open(2) flag bits: access mode in the low two bits, O_CREAT and O_TRUNC.
O_ACCMODE = 3
O_CREAT = 0x40
O_TRUNC = 0x200


def activity_name(operation: Column) -> Column:
    """open, delete or rename; anything else stripped and lowercased.

    ``operation`` is the picked VARIANT: missing, blank or non-text means open.
    """
    text = F.lower(strip(F.when(is_string(operation), F.try_variant_get(operation, "$", "string"))))
    return (F.when(text.isNull() | (text == F.lit("")) | text.isin(*OPEN_NAMES), F.lit("open"))
            .when(text.isin(*DELETE_NAMES), F.lit("delete"))
            .when(text.isin(*RENAME_NAMES), F.lit("rename"))
            .otherwise(text))


def open_operations(flags: Column, read: Column, write: Column, create: Column,
                    truncate: Column) -> Column:
    """Sorted set of read/write/create/truncate from booleans, numeric and text flags.

    ``flags`` is a VARIANT; the four booleans are already read. A false never
    removes an operation another source gave.
    """
    n = F.when(is_number(flags), as_long(flags))
    text = F.lower(F.when(is_string(flags), F.try_variant_get(flags, "$", "string")))
    mode = n.bitwiseAND(F.lit(O_ACCMODE))

    def has(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    wants_read = has(read) | has(mode.isin(0, 2)) | has(text.contains("rdonly")) | has(text.contains("rdwr"))
    wants_write = (has(write) | has(mode.isin(1, 2)) | has(text.contains("wronly"))
                   | has(text.contains("rdwr")) | has(text.contains("append")))
    wants_create = has(create) | has(n.bitwiseAND(F.lit(O_CREAT)) != 0) | has(text.contains("creat"))
    wants_truncate = has(truncate) | has(n.bitwiseAND(F.lit(O_TRUNC)) != 0) | has(text.contains("trunc"))
    ops = F.array(
        F.when(wants_create, F.lit("create")),
        F.when(wants_read, F.lit("read")),
        F.when(wants_truncate, F.lit("truncate")),
        F.when(wants_write, F.lit("write")),
    )
    return F.array_compact(ops)


def flags_text(flags: Column) -> Column:
    """The flags value as text: strings as written, numbers as their JSON text."""
    return F.when(is_string(flags), F.try_variant_get(flags, "$", "string")).otherwise(F.to_json(flags))
