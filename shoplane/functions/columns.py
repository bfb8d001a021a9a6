"""Scalar column functions: rounding, timestamps, phones and emails.

All are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- rounding


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for a non-negative ``a`` and positive ``b`` as ``decimal(38,0)``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal quotient is exact
    and no rounding of the division can move the result.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean ``total / count`` of integers rounded half away from zero to 2 decimals, as double.

    Computed in integers, so it is exact for any count: a double average such
    as 1.005 would otherwise round either way depending on the engine.
    """
    scaled = F.abs(total).cast("decimal(38,0)") * 200 + count
    hundredths = _floor_div(scaled, count.cast("decimal(38,0)") * 2)
    return (F.signum(total) * hundredths.cast("double") / 100.0).cast("double")


def money_mean_6_then_2(cents_total: Column, count: Column) -> Column:
    """Mean of money given its total in cents: round half up to 6 places, then to 2.

    Returns ``decimal(11,2)``; exact integer arithmetic on ``decimal(38,0)``.
    """
    s = F.abs(cents_total).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    micro = _floor_div(s * 20000 + n, n * 2)          # mean in 1e-6 units, half up
    cents = _floor_div(micro * 2 + 10000, F.lit(20000))  # then in 1e-2 units, half up
    signed = F.when(cents_total < 0, -cents).otherwise(cents)
    return (signed / 100).cast("decimal(11,2)")


def to_cents(amount: Column) -> Column:
    """A ``decimal(p,2)`` amount as whole cents (``decimal(38,0)``)."""
    return (amount * 100).cast("decimal(38,0)")


# ---------------------------------------------------------------- timestamps


def round_to_second(ts: Column) -> Column:
    """Round a ``timestamp_ntz`` half up to a whole second (a fraction of .5 goes up)."""
    shifted = ts + F.expr("INTERVAL '0.5' SECOND")
    seconds = F.extract(F.lit("SECOND"), shifted)
    fraction = seconds - F.floor(seconds)
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def truncate_ntz(ts: Column, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the ``minute`` or ``hour`` without any time-zone shift."""
    seconds = F.extract(F.lit("SECOND"), ts)
    if unit == "minute":
        return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    if unit == "hour":
        return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), seconds)
    raise ValueError(unit)


# ---------------------------------------------------------------- phones and emails


def clean_phone(phone: Column) -> Column:
    """Keep every Unicode decimal digit and '+' in order, then the first 20 characters.

    Java's ``\\d`` is ASCII-only, so the class is ``\\p{Nd}``.
    """
    return F.substring(F.regexp_replace(phone, r"[^\p{Nd}+]", ""), 1, 20)


# A well-formed email: exactly one '@'; a local part of 1-64 Unicode letters,
# digits or . _ % + - not starting or ending with '.' and without '..'; a domain
# of at least two dot-separated labels of 1-63 letters, digits or hyphens not
# starting or ending with '-', the last label at least two letters.
_LOCAL = r"[\p{L}\p{Nd}_%+\-]+(?:\.[\p{L}\p{Nd}_%+\-]+)*"
_LABEL = r"[\p{L}\p{Nd}](?:[\p{L}\p{Nd}\-]{0,61}[\p{L}\p{Nd}])?"
_TLD = r"\p{L}{2,63}"
EMAIL_PATTERN = rf"^(?=[^@]{{1,64}}@)({_LOCAL})@(?:{_LABEL}\.)+{_TLD}\z"


def email_is_valid(email: Column) -> Column:
    """True when the email, as stored, is well formed (see ``EMAIL_PATTERN``); null stays null."""
    return email.rlike(EMAIL_PATTERN)


# ---------------------------------------------------------------- defaults


def with_defaults(df, defaults: dict, as_of: str | None = None):
    """Add each column of ``defaults`` that ``df`` lacks, with its default value.

    A default of ``"now"`` is the run's reference time ``as_of`` (given, not
    read from the clock, so reruns agree); columns already present, nulls
    included, are left alone.
    """
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            continue
        if value == "now":
            if as_of is None:
                raise ValueError("a 'now' default needs as_of")
            out = out.withColumn(name, F.lit(as_of).cast("timestamp_ntz"))
        else:
            out = out.withColumn(name, F.lit(value))
    return out
