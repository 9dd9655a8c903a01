"""Typed raw tables from export lines.

The loader keeps the first line per raw order number (compared before any
cleaning, missing numbers as one key) over all files in name-then-line order,
cleans every text column, parses amounts and conforms the rows to the fixed
table spec. It accepts export lines from either source: a scanned CSV folder
or the landed export table; both carry ``source_file`` and ``source_row``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import clean_amount, clean_text, trim_unicode
from ridelake.functions.text import clean_text_sql
from ridelake.operators import drop_full_duplicates, keep_first, keep_first_per_chunk
from ridelake.sources import scan_csv_folder, table_exists, write_table
from ridelake.specs import ATTRIBUTES, MONEY, ORDERS, TableSpec

# Whether the file of a line has the key column.
KEYED = "_keyed"

LINE_COLUMNS = ("source_file", "source_row", "exported_at")

# Data lines per chunk when loading file by file in fixed-size chunks.
DEFAULT_CHUNK_ROWS = 50_000


def conform(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Rows conformed to the spec, followed by the ``keep`` columns; other
    extra columns are dropped.

    Text values are trimmed in a first projection and cleaned from the
    trimmed value in a second one, so each value is trimmed once (Catalyst
    keeps the two projections apart rather than repeat the trim).
    """
    present = set(df.columns)
    text = [c for c in spec.columns if c in present and spec.kind(c) == "text"]
    trimmed = {c: f"__trimmed_{i}" for i, c in enumerate(text)}
    staged = df.select("*", *[trim_unicode(c).alias(t) for c, t in trimmed.items()])
    cols = []
    for c in spec.columns:
        if c in trimmed:
            cols.append(F.expr(clean_text_sql(c, trimmed[c])).alias(c))
        elif c in present:
            cols.append(clean_amount(c).alias(c))
        else:
            cols.append((F.lit(0).cast(MONEY) if spec.kind(c) == "money" else F.lit("")).alias(c))
    return staged.select(*cols, *[F.col(k) for k in keep])


def dedupe_lines(df: DataFrame, spec: TableSpec, chunk_rows: int | None = None) -> DataFrame:
    """Keep the first line per raw key in (source_file, source_row) order.

    With ``chunk_rows`` the key is unique only within each chunk of each file,
    as a loader reading fixed-size chunks leaves it. Without the key column,
    rows equal in every data column are dropped instead, whatever their file; so
    are lines marked as coming from a file without it.
    """
    key = spec.key_column
    if KEYED in df.columns and key in df.columns:
        keyed = dedupe_lines(df.where(F.col(KEYED)).drop(KEYED), spec, chunk_rows)
        return keyed.unionByName(dedupe_lines(df.where(~F.col(KEYED)).drop(KEYED, key), spec), allowMissingColumns=True)
    if key not in df.columns:
        return drop_full_duplicates(df, [c for c in df.columns if c not in (*LINE_COLUMNS, KEYED)])
    if chunk_rows:
        return keep_first_per_chunk(df, key, chunk_rows)
    return keep_first(df, [key], ["source_file", "source_row"])


def load_lines(df: DataFrame, spec: TableSpec, chunk_rows: int | None = None, dedupe: bool = True) -> DataFrame:
    """Export lines -> typed raw table rows (deduplicated, cleaned, conformed)."""
    spec.validate()
    rows = dedupe_lines(df, spec, chunk_rows) if dedupe else df
    return conform(rows, spec)


def raw_orders(lines: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    return load_lines(lines, ORDERS, chunk_rows)


def raw_attributes(lines: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    return load_lines(lines, ATTRIBUTES, chunk_rows)


def clean_lines(lines: DataFrame, spec: TableSpec, keep: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Every export line cleaned as the loader cleans it, not deduplicated,
    followed by the line columns in ``keep``."""
    return conform(lines, spec, keep=[c for c in keep if c in lines.columns])


def ingest_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    spec: TableSpec,
    chunk_rows: int | None = None,
    multi_line: bool = True,
) -> bool:
    """Load a CSV export folder into table ``spec.name`` under ``root``.

    The folder is checked first: without a ``*.csv`` file nothing is written
    and the existing table stays as it was (returns False). Otherwise the
    table is replaced in one step (returns True). The spec is validated
    before anything is read or written.
    """
    spec.validate()
    lines = scan_csv_folder(spark, folder, spec.rename, multi_line=multi_line, mark=(spec.key_column, KEYED))
    if lines is None:
        return False
    write_table(load_lines(lines, spec, chunk_rows), root, spec.name)
    return True


def ingest_folder_chunked(
    spark: SparkSession,
    folder: str,
    root: str,
    spec: TableSpec,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> bool:
    """Load a folder the way a chunk-by-chunk loader does: deduplicate within
    each chunk of each file, replace the table with the first chunk of the
    first file and append all other chunks (in one more write)."""
    spec.validate()
    lines = scan_csv_folder(spark, folder, spec.rename)
    if lines is None:
        return False
    first_file = lines.agg(F.min("source_file")).first()[0]
    first = (F.col("source_file") == F.lit(first_file)) & (F.col("source_row") <= chunk_rows)
    write_table(load_lines(lines.where(first), spec, chunk_rows), root, spec.name)
    if not table_exists(spark, root, spec.name):
        raise RuntimeError("first chunk write did not publish the table")
    write_table(load_lines(lines.where(~first), spec, chunk_rows), root, spec.name, mode="append")
    return True
