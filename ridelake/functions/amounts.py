"""Money columns: lenient parsing of exported amounts and compact labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import NULL_TOKENS, _col, is_null_token, sql_list, sql_name, trim_sql, trim_unicode
from ridelake.specs import MONEY

def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def clean_amount(c: Column | str) -> Column:
    """Parse an exported amount into ``decimal(38,9)``; never NULL.

    Commas are thousands marks and a dot is the decimal point, so ``24,000``
    is 24000, ``1,5`` is 15 and ``24.000`` is 24. NULL, null tokens,
    unparseable, non-finite or overflowing text all give 0.
    """
    if isinstance(c, str):
        return F.expr(clean_amount_sql(c))
    parsed = trim_unicode(F.replace(trim_unicode(c), F.lit(","), F.lit(""))).try_cast(MONEY)
    return F.when(is_null_token(c), _zero()).otherwise(F.coalesce(parsed, _zero()))


def clean_amount_sql(column: str) -> str:
    """``clean_amount`` as one SQL expression over a named column."""
    c = sql_name(column)
    digits = f"replace({trim_sql(c)}, ',', '')"
    # only a value that lost a comma can have white space at its end again
    parsed = f"try_cast(CASE WHEN contains({c}, ',') THEN {trim_sql(digits)} ELSE {trim_sql(c)} END AS DECIMAL(38, 9))"
    zero = "CAST(0 AS DECIMAL(38, 9))"
    return f"CASE WHEN {c} IS NULL OR {c} IN ({sql_list(NULL_TOKENS)}) THEN {zero} ELSE coalesce({parsed}, {zero}) END"


def is_bad_amount(c: Column | str) -> Column:
    """True when a present, non-token amount does not read as a finite decimal."""
    c = _col(c)
    parsed = trim_unicode(F.replace(trim_unicode(c), F.lit(","), F.lit(""))).try_cast(MONEY)
    return ~is_null_token(c) & parsed.isNull()


def _plain_number(v: Column) -> Column:
    """Decimal text without trailing fractional zeros: 999.000 -> 999."""
    s = v.cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def compact_amount(c: Column | str) -> Column:
    """Dashboard label of an amount: ``1.3K``, ``2.5M``, ``1B``.

    NULL or 0 gives ``0``. From 1e9, 1e6 or 1e3 up, divide by that unit,
    round half up to one decimal, drop a trailing ``.0`` and append B, M or K.
    The unit is chosen before rounding, so 999950 is ``1000K``. Smaller and
    negative values print as plain numbers without trailing zeros.
    """
    v = _col(c).cast("decimal(38,9)")

    def scaled(unit: int, suffix: str) -> Column:
        # Multiplied at full scale, the value is rounded once.
        exact = F.round(v.try_cast("decimal(27,9)") * F.lit(Decimal(1) / unit), 1)
        r = F.coalesce(exact, F.round(v / F.lit(unit).cast("decimal(38,0)"), 1)).cast("decimal(38,1)")
        return F.concat(F.regexp_replace(r.cast("string"), r"\.0$", ""), F.lit(suffix))

    return (
        F.when(v.isNull() | (v == 0), F.lit("0"))
        .when(v >= 1_000_000_000, scaled(1_000_000_000, "B"))
        .when(v >= 1_000_000, scaled(1_000_000, "M"))
        .when(v >= 1_000, scaled(1_000, "K"))
        .otherwise(_plain_number(v))
    )
