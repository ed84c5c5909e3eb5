"""IPv4 address parsing as native column expressions (no Python per row).

The parse is one anchored regular expression, which also checks the range of each part, and
one split whose parts are folded into the number, so it stays cheap even where the optimizer
evaluates it more than once (a join on the parsed value gets an inferred not-null filter below
the projection).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII digits worth 0 to 255, leading zeros allowed.
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?<=[0-9])"

# Four of them with dots between and nothing else (no spaces, signs or empty parts).
IPV4_SHAPE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_is_valid(address: Column) -> Column:
    """True when the text is a dotted quad with each part 0-255 (leading zeros allowed)."""
    return ipv4_to_long(address).isNotNull()


def ipv4_to_long(address: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted quad, else NULL."""
    number = F.aggregate(F.split(address, r"\."), F.lit(0).cast("long"),
                         lambda total, part: F.shiftleft(total, 8) + part.cast("long"))
    return F.when(address.rlike(IPV4_SHAPE), number)


def ipv4_block(value: Column, bits: int = 16) -> Column:
    """The address with its low `bits` bits cleared (the /16 block start by default)."""
    return F.shiftleft(F.shiftright(value, bits), bits)
