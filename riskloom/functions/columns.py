"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so it is skipped by aggregates and fails comparisons.

    Spark orders NaN above every number; the risk rules treat a NaN amount as
    missing instead.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_even(c: ColumnOrName, places: int) -> Column:
    """Round to ``places`` decimals: scale as a double, round half to even, unscale.

    This is not decimal rounding: 0.125 gives 0.12 and 0.545 gives 0.55,
    because the scaled double decides the tie.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: ColumnOrName, b: ColumnOrName, default: float | None = 0.0) -> Column:
    """``a / b`` as a double, ``default`` when ``b`` is zero or null."""
    ratio = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(default)))


def as_flag(predicate: Column) -> Column:
    """Boolean predicate to a 0/1 integer, a null predicate giving 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; null stays null (``least``/``greatest`` would not)."""
    c = _col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def month_key(d: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def seeded_unit(seed: int, purpose: str, key: ColumnOrName) -> Column:
    """A repeatable uniform draw in [0, 1) from the seed, a purpose tag and a key.

    The draw depends only on its inputs, never on row order or partitioning,
    so a recomputed task (after an executor loss) draws the same value.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), _col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def format_id(pattern: str, n: ColumnOrName) -> Column:
    """Zero-padded identifier such as ``format_id('PRV%09d', n)``; never truncates long numbers."""
    return F.format_string(pattern, _col(n))


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a real date in ``fmt`` gives null instead of an error."""
    return F.try_to_date(_col(c), fmt)


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def add_days(d: ColumnOrName, n: int | ColumnOrName) -> Column:
    """The date ``n`` days after ``d``."""
    return F.date_add(_col(d), n if isinstance(n, int) else _col(n))


def replace_value(c: ColumnOrName, old: float, new: float) -> Column:
    """``new`` where the value equals ``old``; other values (and nulls) unchanged."""
    c = _col(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def fill_missing(c: ColumnOrName, value: float) -> Column:
    """``value`` where the column is null or NaN."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(value))


def sum_if(value: ColumnOrName, flag: ColumnOrName) -> Column:
    """Aggregate: sum of ``value`` over rows whose ``flag`` is 1; 0 when there are none."""
    return F.coalesce(F.sum(F.when(_col(flag) == 1, _col(value))), F.lit(0))
