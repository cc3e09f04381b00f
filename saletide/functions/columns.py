"""Column builders used across the jobs.

Every function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0

# Unicode-aware white space at either end (tabs, no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def utc_wall_time(ts: Column | str) -> Column:
    """Instant (``timestamp``) to its UTC wall time (``timestamp_ntz``).

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def parse_instant(text: Column | str) -> Column:
    """ISO 8601 text with ``Z`` or an offset to an instant; the offset is applied.

    Malformed text raises under ANSI mode rather than silently becoming NULL.
    """
    return _col(text).cast("timestamp")


def parse_iso_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else (years, quarters, words,
    impossible days such as 2021-02-30) gives NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts_ntz))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days (seconds / 86,400) from ``start`` to ``end``.

    A date start means its midnight.  Both sides are wall times (NTZ).
    """
    s = _col(start).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", s, _col(end)) / F.lit(MICROS_PER_DAY)


def cents(c: Column | str) -> Column:
    """Money rounded half up to cents, as ``decimal(12,2)``."""
    return _col(c).cast("decimal(12,2)")


def implied_discount(deal: Column | str, regular: Column | str) -> Column:
    """``100 (regular - deal) / regular`` rounded half-even to 2 places; NULL unless regular > 0."""
    d, r = cents(deal), cents(regular)
    # Subtracting in cents keeps exact ties exact.
    return F.when(r > 0, F.bround((100 * (r - d)).cast("double") / r.cast("double"), 2))


# Review tiers by Steam score: upper bounds (inclusive) and labels, low to high.
REVIEW_TIERS = [(29, "Terrible"), (49, "Poor"), (69, "Mixed"), (84, "Good")]
REVIEW_TIER_TOP = "Excellent"
REVIEW_TIER_ORDER = ["Terrible", "Poor", "Mixed", "Good", "Excellent"]


def review_tier(score: Column | str) -> Column:
    """Review tier of a 0-100 score; NULL gives ``Unknown``."""
    s = _col(score)
    expr = F.when(s.isNull(), F.lit("Unknown"))
    for upper, label in REVIEW_TIERS:
        expr = expr.when(s <= upper, F.lit(label))
    return expr.otherwise(F.lit(REVIEW_TIER_TOP))


# Exploration price tiers of a regular price, right-closed.
PRICE_TIER_ORDER = ["free", "under 5", "$5-10", "$10-20", "$20-30", "$30+"]


def price_tier(price: Column | str) -> Column:
    """0 free; up to 5; up to 10; up to 20; up to 30; above 30.  NULL stays NULL."""
    p = _col(price)
    return (F.when(p == 0, F.lit("free"))
            .when(p <= 5, F.lit("under 5"))
            .when(p <= 10, F.lit("$5-10"))
            .when(p <= 20, F.lit("$10-20"))
            .when(p <= 30, F.lit("$20-30"))
            .when(p > 30, F.lit("$30+")))


# Launch-price bands of the comparison interface, left-closed (en dashes).
PRICE_BANDS = [(0, 10, "Under $10"), (10, 20, "$10–19.99"), (20, 30, "$20–29.99"),
               (30, 60, "$30–59.99"), (60, None, "$60+")]


def price_band(price: Column | str) -> Column:
    """Band of a launch price; negative or NULL prices have none."""
    p = _col(price)
    expr = None
    for lower, upper, label in PRICE_BANDS:
        cond = p >= lower if upper is None else (p >= lower) & (p < upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Days-to-first-discount buckets of the comparison interface, right-closed (en dashes).
TIMING_BUCKETS = [(-1, 30, "0–30"), (30, 90, "31–90"), (90, 180, "91–180"),
                  (180, 365, "181–365"), (365, None, "366+")]

# First-sale bins of the exploration, right-closed; exactly 0 gets no bin.
SALE_BINS = [(0, 7, "0-7"), (7, 30, "8-30"), (30, 90, "31-90"), (90, 150, "91-150"),
             (150, 365, "150+")]


def right_closed_bucket(value: Column | str, bins) -> Column:
    """Label of the ``(lower, upper]`` bin holding ``value``; NULL outside all bins."""
    v = _col(value)
    expr = None
    for lower, upper, label in bins:
        cond = v > lower if upper is None else (v > lower) & (v <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def timing_bucket(days: Column | str) -> Column:
    return right_closed_bucket(days, TIMING_BUCKETS)


def sale_bin(days: Column | str) -> Column:
    return right_closed_bucket(days, SALE_BINS)


def log_peak(peak: Column | str) -> Column:
    """``ln(1 + peak)``."""
    return F.log1p(_col(peak).cast("double"))
