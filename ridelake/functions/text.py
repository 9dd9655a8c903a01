"""Cleaning of exported text fields, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole cell values that the export reader treats as a missing value.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "<NA>", "#N/A"]

# Whole values, after trimming and dropping ".0", that mean "missing".
BLANK_MARKERS = ["nan", "None", "<NA>"]

# Every Unicode whitespace character (Python's str.isspace), which includes the
# file/group/record/unit separators U+001C..U+001F; U+200B is not whitespace.
UNICODE_SPACE = "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(text: str) -> str:
    """A Spark SQL string literal; non-printable and non-ASCII characters as
    ``\\uXXXX`` escapes."""
    out = []
    for ch in text:
        if ch in "'\\":
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def sql_list(values) -> str:
    return ", ".join(sql_literal(v) for v in values)


def sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


_SPACE_SQL = sql_literal(UNICODE_SPACE)


def trim_sql(value: str) -> str:
    """``trim_unicode`` of a SQL expression.

    A trim by a set of characters walks the whole value, so it only runs on values
    with such a character at one of their ends, which are few.
    """
    ends = " OR ".join(f"contains({_SPACE_SQL}, substr({value}, {at}, 1))" for at in (1, -1))
    return f"CASE WHEN {ends} THEN btrim({value}, {_SPACE_SQL}) ELSE {value} END"


def clean_text_sql(column: str, trimmed: str | None = None) -> str:
    """``clean_text`` as one SQL expression over a named column.

    Building the expression from SQL text takes one call into the JVM
    instead of dozens, which keeps plan construction fast for wide tables.
    ``trimmed`` names a column that already holds the trimmed value, so the
    trim is computed once per value instead of in every branch.
    """
    c = sql_name(column)
    t = sql_name(trimmed) if trimmed else f"({trim_sql(c)})"
    markers = sql_list(BLANK_MARKERS)
    whole = f"substr({t}, 1, length({t}) - 2)"
    # only a value that lost its ".0" can have white space at its end again
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ({sql_list(NULL_TOKENS)}) THEN '' "
        f"WHEN endswith({t}, '.0') THEN CASE WHEN {whole} IN ({markers}) THEN '' ELSE btrim({whole}, {_SPACE_SQL}) END "
        f"WHEN {t} IN ({markers}) THEN '' ELSE {t} END"
    )


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode whitespace (tabs, line breaks, no-break and ideographic
    spaces) from both ends; ``F.trim`` alone only removes plain spaces."""
    if isinstance(c, str):
        return F.expr(trim_sql(sql_name(c)))
    spaces = F.lit(UNICODE_SPACE)
    ends = spaces.contains(F.substring(c, 1, 1)) | spaces.contains(F.substring(c, -1, 1))
    return F.when(ends, F.btrim(c, spaces)).otherwise(c)


def drop_trailing_zero(c: Column) -> Column:
    """Drop one trailing ``.0`` (spreadsheets turn ids into floats)."""
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def is_null_token(c: Column | str) -> Column:
    """True when the cell is NULL or one of the exact null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Clean one exported text value; never returns NULL.

    NULL or an exact null token gives ''. Otherwise: trim Unicode whitespace,
    drop one trailing ``.0``, turn whole ``nan``/``None``/``<NA>`` into '',
    and trim again. Case and accents stay. Only built-in string functions
    are used (no regular expressions), so it stays cheap on long texts.
    """
    if isinstance(c, str):
        return F.expr(clean_text_sql(c))
    t = drop_trailing_zero(trim_unicode(c))
    t = trim_unicode(F.when(t.isin(BLANK_MARKERS), F.lit("")).otherwise(t))
    return F.when(is_null_token(c), F.lit("")).otherwise(t)
