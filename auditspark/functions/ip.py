"""IPv4 text to a 32-bit integer, as a column expression.

IPv6 and unreadable text give null, so range lookups treat them as unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .times import col_of

_IPV4 = r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)$"


def ipv4_to_long(c) -> Column:
    """Dotted IPv4 to an integer in [0, 2^32); null for anything else."""
    text = col_of(c)
    parts = [F.regexp_extract(text, _IPV4, i).cast("long") for i in range(1, 5)]
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(text.rlike(_IPV4), value)


def cidr_bounds(cidr: str) -> tuple[int, int]:
    """First and last address of an IPv4 CIDR block, inclusive."""
    import ipaddress

    net = ipaddress.ip_network(cidr, strict=False)
    return int(net.network_address), int(net.broadcast_address)
