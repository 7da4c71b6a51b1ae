"""Column expressions used across jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recontab import schemas

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def method_rank(method: str | Column = "extraction_method") -> Column:
    """Preference rank of an extraction method; null outside the domain."""
    m = col(method)
    expr = None
    for name, rank in schemas.METHOD_RANK.items():
        expr = (F.when(m == name, F.lit(rank)) if expr is None
                else expr.when(m == name, F.lit(rank)))
    return expr


def pct_difference(a: str | Column, b: str | Column) -> Column:
    """|a - b| / max(|a|, 1) * 100, in that operation order; null if a side is."""
    a, b = col(a), col(b)
    return F.abs(a - b) / F.greatest(F.abs(a), F.lit(1.0)) * F.lit(100.0)


def comparison_status(a: str | Column, b: str | Column,
                      tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> Column:
    """Five-way outcome of comparing value a with value b."""
    a, b = col(a), col(b)
    pct = pct_difference(a, b)
    return (F.when(a.isNull(), "missing_a")
            .when(b.isNull(), "missing_b")
            .when(pct == 0, "match")
            .when(pct <= F.lit(tolerance_pct), "minor_diff")
            .otherwise("mismatch"))


def status_from_comparison(status: str | Column) -> Column:
    """Fact status for a metric key whose first two sources were compared."""
    s = col(status)
    expr = None
    for outcome, fact_status in schemas.STATUS_FROM_COMPARISON.items():
        expr = (F.when(s == outcome, fact_status) if expr is None
                else expr.when(s == outcome, fact_status))
    return expr.otherwise(schemas.STATUS_OTHERWISE)


def binary_status(status: str | Column) -> Column:
    """match is validated; every other outcome is suspicious."""
    return F.when(col(status) == "match", "validated_match").otherwise(schemas.STATUS_OTHERWISE)


def normalize_newlines(text: str | Column) -> Column:
    """CRLF, then any lone CR, becomes LF."""
    return F.regexp_replace(F.regexp_replace(col(text), "\r\n", "\n"), "\r", "\n")


def strip_ws(text: str | Column) -> Column:
    """Remove white space (Python's definition) at both ends.  Only the ends are looked at,
    so the text between them costs nothing."""
    return F.btrim(col(text), F.lit(schemas.WHITE_SPACE))


def norm_ticker(ticker: str | Column = "ticker") -> Column:
    return F.upper(strip_ws(ticker))


def content_hash(body: str | Column = "body") -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text after newline normalisation."""
    return F.sha2(normalize_newlines(body), 256)


def ts_literal(iso: str) -> Column:
    """A timestamp literal from ISO-8601 text with an offset, e.g. ...Z."""
    return F.lit(iso).cast("timestamp")


def whole_days_between(later: str | Column, earlier: str | Column) -> Column:
    """Floor of the elapsed time in days of 86,400 seconds."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def utc_text(ts: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(col(ts), F.current_timezone()), fmt)


def string_array(values) -> Column:
    """A literal array<string>, typed even when empty."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def key_text(*cols: str) -> Column:
    """Key parts joined as text with '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def group_by_hash(df: DataFrame, *key: str | Column) -> GroupedData:
    """Groups by ``key``, led by its hash as ``_hash``.  An aggregate that keeps text sorts its rows by
    key, and the hash tells nearly all of them apart without a look at the key's own texts."""
    return df.groupBy(F.xxhash64(*key).alias("_hash"), *key)


def explode_rows(df: DataFrame, keep, array: str | Column, *names: str) -> DataFrame:
    """One row per element of ``array`` (an array or a map), led by its
    0-based position, with the ``keep`` columns; empty or null arrays give no
    row.  This is posexplode written as posexplode_outer and a filter on the
    position: for posexplode Spark infers a ``size(array) > 0`` filter and
    pushes it below an earlier repartition, so an expensive array (tokenised
    or repaired text) would be built twice, once before the work is spread."""
    return (df.select(*keep, F.posexplode_outer(col(array)).alias(*names))
            .where(F.col(names[0]).isNotNull()))
