"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring classes of a player's points per game: strictly above each bound, checked in order.
PLAYER_TIERS = ((20, "star"), (15, "good"), (10, "average"))
# Quality classes of an actor's mean film rating: strictly above each bound, checked in order.
ACTOR_TIERS = ((8, "star"), (7, "good"), (6, "average"))

# Traffic-source rules for referrers: case-sensitive substring, first match wins, in this order.
REFERRER_RULES = (
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("ridgeline", "On Site"),
    ("quillfeather", "On Site"),
)


def classify_tiers(measure: Column, tiers: Sequence[tuple[float, str]], default: str = "bad") -> Column:
    """Label by strict thresholds checked in order; values at or below all bounds, and NULL, get ``default``."""
    expr = None
    for bound, label in tiers:
        cond = measure > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def classify_referrer(referrer: Column, rules: Sequence[tuple[str, str]] = REFERRER_RULES) -> Column:
    """First rule whose substring occurs in the referrer wins; otherwise the raw value (NULL stays NULL)."""
    expr = None
    for needle, label in rules:
        cond = referrer.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(referrer)


def day_bit(days_back: Column) -> Column:
    """2^(31 - d) as a bigint: day 0 (the as-of day) is the top bit of a 32-bit bitmap."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), 31 - days_back.cast("int"))


def bitmap_of_dates(dates: Column, as_of: Column) -> Column:
    """Pack the distinct dates of an array falling in [as_of - 31, as_of] into a 32-bit bitmap (a bigint)."""
    in_range = F.filter(
        F.array_distinct(dates),
        lambda d: (F.datediff(as_of, d) >= 0) & (F.datediff(as_of, d) <= 31),
    )
    return F.aggregate(
        in_range,
        F.lit(0).cast("bigint"),
        lambda acc, d: acc.bitwiseOR(day_bit(F.datediff(as_of, d))),
    )


# Masks over a 32-day bitmap whose top bit is the as-of day.
LAST_7_DAYS_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text a.b.c.d to a*2^24 + b*2^16 + c*2^8 + d; NULL unless it has four numeric parts of 0..255."""
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    value = octets[0] * F.lit(16777216) + octets[1] * F.lit(65536) + octets[2] * F.lit(256) + octets[3]
    in_range = None
    for o in octets:
        cond = o <= F.lit(255)
        in_range = cond if in_range is None else in_range & cond
    return F.when(ip.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$") & in_range, value)


def hash_bucket(experiment: Column, unit: Column, buckets: int = 10000) -> Column:
    """Stable bucket of a unit: the first 8 hex digits of md5('<experiment>:<unit>') modulo ``buckets``."""
    digest = F.md5(F.concat(experiment, F.lit(":"), unit.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
