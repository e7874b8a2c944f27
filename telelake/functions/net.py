"""Addresses, hostnames and flow measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telelake.functions.fields import bound, strip

# Dotted-decimal IPv4 with octets 0-255 and no leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}$"


# IPv6 groups in lower case: all eight, or fewer around one double colon.
_GROUP = "[0-9a-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP})*)?"
IPV6_PATTERN = rf"^(?:(?:{_GROUP}:){{7}}{_GROUP}|{_GROUPS}::{_GROUPS})$"


def _shortest(groups: Column) -> Column:
    """Groups written ``:a:b:...:h:`` with their first longest run of zeros as a double colon (RFC 5952)."""
    runs = [F.when(groups.contains(":0" * n + ":"), F.regexp_replace(groups, f"^(.*?)(?::0){{{n}}}:", "$1::")) for n in range(8, 1, -1)]
    return F.regexp_replace(F.coalesce(*runs, groups), "^:(?!:)|(?<!:):$", "")


def _dotted(address: Column) -> Column:
    """IPv4-mapped addresses end in their IPv4 form."""
    mapped = rf"^::ffff:({_GROUP}):({_GROUP})$"
    high, low = (F.conv(F.regexp_extract(address, mapped, n), 16, 10).cast("int") for n in (1, 2))
    return F.when(address.rlike(mapped), F.format_string(
        "::ffff:%d.%d.%d.%d", F.shiftright(high, 8), high % 256, F.shiftright(low, 8), low % 256)).otherwise(address)


def canonical_ipv6(text: Column) -> Column:
    """Standard text of a valid IPv6 address (RFC 5952, IPv4-mapped kept dotted, a zone kept as written), else NULL."""
    def in_groups(address: Column) -> Column:
        """An IPv4 ending as two groups."""
        last = F.substring_index(address, ":", -1)
        octet = [F.split_part(last, F.lit("."), F.lit(n)).try_cast("int") for n in (1, 2, 3, 4)]
        ending = F.format_string("%x:%x", octet[0] * 256 + octet[1], octet[2] * 256 + octet[3])
        return F.when(last.rlike(IPV4_PATTERN), F.concat(F.regexp_replace(address, "[^:]*$", ""), ending)).otherwise(address)

    def written(address: Column) -> Column:
        known = F.regexp_count(address, F.lit(_GROUP))
        full = F.concat(F.lit(":"), F.split_part(address, F.lit("::"), F.lit(1)), F.lit(":"), F.repeat(F.lit("0:"), 8 - known),
                        F.split_part(address, F.lit("::"), F.lit(2)), F.lit(":"))
        groups = F.regexp_replace(F.regexp_replace(full, ":{2,}", ":"), ":0+(?=[0-9a-f])", ":")
        valid = address.rlike(IPV6_PATTERN) & ((known < 8) | ~address.contains("::"))
        return F.when(valid, bound(bound(groups, _shortest), _dotted))

    address, zone = F.regexp_extract(text, "(?s)^([^%]*)", 1), F.regexp_extract(text, "(?s)(%.*)$", 1)
    return F.when(~text.contains("/") & zone.rlike("(?s)^(%[^%]+)?$"),
                  F.concat(bound(bound(F.lower(address), in_groups), written), zone))


def canonical_ip(text: Column) -> Column:
    """Canonical text of a valid IPv4 or IPv6 address, else NULL. IPv4 is kept as written."""
    t = strip(text)
    return F.when(t.rlike(IPV4_PATTERN), t).when(t.contains(":"), canonical_ipv6(t))


def ip_family(canonical: Column) -> Column:
    return (F.when(canonical.isNull(), F.lit(None).cast("bigint"))
            .when(canonical.contains(":"), F.lit(6)).otherwise(F.lit(4)).cast("bigint"))


def dns_name(text: Column) -> Column:
    """DNS and TLS names: stripped, all trailing dots removed, lowercased."""
    return F.lower(F.regexp_replace(strip(text), r"\.+$", ""))


def http_host(text: Column) -> Column:
    """HTTP Host header: stripped and lowercased; ``[v6]`` unwrapped, else cut at the first colon."""
    t = F.lower(strip(text))
    bracketed = t.startswith("[") & (F.instr(t, "]") > 0)
    host = (F.when(bracketed, F.regexp_extract(t, r"^\[([^\]]*)\]", 1))
            .when(t.startswith("["), t)
            .otherwise(F.substring_index(t, ":", 1)))
    return F.when(host != F.lit(""), host)


def direction_id(local_orig: Column, local_resp: Column) -> Column:
    """OCSF direction from Zeek locality booleans: outbound 2, inbound 1, local 4, else 0."""
    return (F.when(local_orig & ~local_resp, F.lit(2))
            .when(~local_orig & local_resp, F.lit(1))
            .when(local_orig & local_resp, F.lit(4))
            .otherwise(F.lit(0))).cast("bigint")
