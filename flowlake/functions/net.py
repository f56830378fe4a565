"""IPv4 address expressions: validation, numeric form and /24 network."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def _octets(address: Column) -> list[Column]:
    parts = F.split(address, r"\.", 4)
    return [F.element_at(parts, i).try_cast("int") for i in range(1, 5)]


def is_ipv4(address: Column) -> Column:
    """True for a dotted quad whose four decimal parts lie in 0..255."""
    shaped = F.coalesce(address.rlike(_IPV4_SHAPE), F.lit(False))
    return shaped & F.when(shaped, F.greatest(*_octets(address)) <= 255).otherwise(F.lit(False))


def ipv4_number(address: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted quad, else null."""
    a, b, c, d = _octets(address)
    value = (a.cast("bigint") * F.lit(1 << 24) + b.cast("bigint") * F.lit(1 << 16)
             + c.cast("bigint") * F.lit(1 << 8) + d.cast("bigint"))
    return F.when(is_ipv4(address), value)


def ipv4_subnet24(address: Column) -> Column:
    """'a.b.c.0/24' without leading zeros for a valid dotted quad, else null."""
    a, b, c, _ = _octets(address)
    return F.when(is_ipv4(address), F.concat(F.concat_ws(".", a, b, c), F.lit(".0/24")))
