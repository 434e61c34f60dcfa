"""IPv4 text to number, and the fields of access-log and IP-rule lines.

An address is split on '.', trailing empty parts are dropped, and every
remaining part must be 1 to 18 ASCII digits. The number starts at 0 and, part
by part from the left, becomes ``(n << 8) | part`` in 64-bit arithmetic.
Neither the number of parts nor their range is checked, so ``1.2.3`` gives
66051 and ``1.2.3.256`` gives 16909056.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more dot-separated digit runs, then any number of trailing dots.
ADDRESS_PATTERN = r"^[0-9]{1,18}(\.[0-9]{1,18})*\.*\z"
DIGITS_PATTERN = r"^[0-9]{1,18}\z"


def fields(line: Column) -> Column:
    """All '|'-separated fields, trailing empty ones included."""
    return F.split(line, r"\|", -1)


def is_address(ip: Column) -> Column:
    return F.coalesce(ip.rlike(ADDRESS_PATTERN), F.lit(False))


def address_number(ip: Column) -> Column:
    """64-bit shift-and-OR fold of the address parts; NULL when a part is not a number."""
    parts = F.split(F.regexp_replace(ip, r"\.+$", ""), r"\.", -1)
    return F.aggregate(
        parts, F.lit(0).cast("bigint"),
        lambda acc, part: F.shiftleft(acc, 8).bitwiseOR(part.try_cast("bigint")))


def is_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(DIGITS_PATTERN), F.lit(False))
