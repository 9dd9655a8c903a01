"""Removal of repeated runs of lines.

A run counts by its content, so that headings, closing braces and blank lines stay.
From each line that is not blank the shortest run that counts is taken, onwards and
backwards, and named by the hashes of its lines. Any longer run that counts is
covered by those within it, so the union of the repeated ones is the union of all
maximal repeated runs. The first run of a name in the order of documents stands, and
the later copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(*parts: Column) -> Column:
    """A name of 128 bits for a line or a run of lines."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _run(start: Column, length: Column) -> Column:
    """Both as one number, which Spark compares by hash."""
    return F.shiftleft(start.cast("long"), 32) + length


def _shortest_runs(lines: str, min_lines: int, min_chars: int) -> Column:
    """The shortest run that counts from each line on, NULL if there is none.

    ``lines`` names the column with number and size of the lines that are not
    blank, in either order. Each has a character at least, which bounds how many
    are looked at.
    """

    def shortest(first: Column, i: Column) -> Column:
        def longer(run: Column, line: Column) -> Column:
            chars = run["chars"] + line["size"]
            enough = (chars >= min_chars) & (F.abs(line["at"] - first["at"]) + 1 >= min_lines)
            return F.when(run["last"].isNotNull(), run).otherwise(F.struct(chars.alias("chars"), F.when(enough, line["at"]).alias("last")))

        none = F.struct(F.lit(0).alias("chars"), F.lit(None).cast("int").alias("last"))
        last = F.aggregate(F.slice(lines, i + 1, F.lit(max(min_lines, min_chars))), none, longer, lambda run: run["last"])
        return F.when(last.isNotNull(), _run(F.least(first["at"], last), F.abs(last - first["at"]) + 1))

    return F.transform(lines, shortest)


def _repeated(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Per document, the numbers (from 0) of its lines in later copies of runs."""
    lines = docs.where("id is not null and text is not null").select("id", F.split("text", "\n").alias("lines"))
    sizes = F.transform("lines", lambda x, i: F.struct(i.alias("at"), F.length(F.btrim(x, F.lit(" \t\r\v\f"))).alias("size")))
    names = F.transform("lines", lambda x: _name(x))
    single = F.transform("lines", lambda x, i: F.when(F.length(x) >= min_chars, _run(i, F.lit(1))))
    lines = lines.select("id", names.alias("names"), single.alias("single"), F.filter(sizes, lambda x: x["size"] > 0).alias("onwards"))
    lines = lines.withColumn("backwards", F.reverse("onwards"))
    runs = F.array_distinct(F.concat("single", *(_shortest_runs(order, min_lines, min_chars) for order in ("onwards", "backwards"))))

    def named(run: Column) -> Column:
        start, length = F.shiftright(run, 32).cast("int"), run.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return F.struct(start.alias("start"), length.alias("length"), _name(F.slice("names", start + 1, length)).alias("name"))

    runs = lines.select("id", F.explode(F.transform(F.filter(runs, lambda x: x.isNotNull()), named)).alias("run")).select("id", "run.start", "run.length", "run.name")
    place = F.struct("id", "start")
    first = runs.groupBy("length", "name").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    later = runs.join(first, ["length", "name"]).where(place > F.col("first"))
    return later.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("copies"))


def remove_repeated_runs(docs: DataFrame, min_lines: int = 3, min_chars: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without later copies of repeated runs of lines.

    A run is repeated if the same lines follow each other in a document with a
    smaller id, or earlier in the same one. It counts if it is a line of
    ``min_chars`` characters, or if it has ``min_lines`` lines, the first and last of
    them not blank, with ``min_chars`` characters besides the white space at their
    ends. Returns
    ``document``, a struct with the columns of ``docs`` and the text that is
    left, and ``n_lines`` and ``n_removed``. NULL texts and documents without an
    id stay as they are; rows that share an id are copies of one document and
    lose the same lines.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    rows = rows.select(F.col("document")[doc_id].alias("id"), "document")
    found = _repeated(rows.select("id", F.col("document")[text].cast("string").alias("text")), min_lines, min_chars)
    rows = rows.join(found.hint("shuffle_hash"), "id", "left")

    lines = F.split(F.col("document")[text], "\n")
    gone = F.flatten(F.transform("copies", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rows = rows.withColumn("numbers", F.when(F.col("copies").isNotNull(), numbers))
    # as the value of an outer function the lines are split once, not for each number
    left = F.transform(F.array(lines), lambda every: F.array_join(F.transform("numbers", lambda i: F.get(every, i)), "\n"))[0]
    n_lines = F.when(F.col("document")[text].isNull(), 0).otherwise(F.size(lines))
    return rows.select(
        F.when(F.col("numbers").isNull(), F.col("document")).otherwise(F.col("document").withField(text, left)).alias("document"),
        n_lines.alias("n_lines"),
        F.when(F.col("numbers").isNull(), 0).otherwise(n_lines - F.size("numbers")).alias("n_removed"),
    )
