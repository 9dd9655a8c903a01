"""File-system metadata operations through Hadoop's FileSystem API.

Only listings, renames and reading one header line per file happen on the
Spark driver; row data is always read by executors.
"""

from __future__ import annotations

import csv
import io
import uuid

from pyspark.sql import SparkSession

BOM = "\ufeff"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Files directly in ``folder`` whose name ends with ``suffix``, by name.

    Sub-folders are not searched. A missing folder holds no files.
    """
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        if st.isFile():
            name = st.getPath().getName()
            if name.endswith(suffix):
                found.append(st.getPath().toString())
    return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])


def is_hidden(path: str) -> bool:
    """Spark's readers skip files whose name starts with a dot or an underscore."""
    return path.rsplit("/", 1)[-1].startswith((".", "_"))


def link(spark: SparkSession, paths: list[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Other paths under which Spark reads hidden files, and the options it needs.

    The files stay where they are: each one is mounted under a plain name in a
    Hadoop view file system that exists for the reads with these options only.
    """
    table = f"files-{uuid.uuid4().hex}"
    links, options = {}, {}
    for i, path in enumerate(paths):
        links[path] = f"viewfs://{table}/{i}.csv"
        options[f"fs.viewfs.mounttable.{table}.link./{i}.csv"] = _path(spark, path)[1].toUri().toString()
    return links, options


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def read_header(spark: SparkSession, path: str, max_chars: int = 1 << 20) -> list[str]:
    """Header names of one CSV file, exactly as written, without a BOM.

    Reads only the first record; quoted names may contain commas or line
    breaks. The first line that isn't blank is the header, as for Spark's CSV
    reader; a file without one has no header. A quote that stays open for
    ``max_chars`` is an error.
    """
    jvm = spark.sparkContext._jvm
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = ""
        while len(text) < max_chars:
            line = reader.readLine()
            if line is None:
                break
            if not text and not line.removeprefix(BOM).strip():
                continue
            text = text + line if not text else text + "\n" + line
            if text.count('"') % 2 == 0:
                break
        if text.count('"') % 2:
            raise ValueError(f"{path}: malformed header, a quote is not closed")
    finally:
        stream.close()
    if text.startswith(BOM):
        text = text[1:]
    if not text:
        return []
    return next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True))
