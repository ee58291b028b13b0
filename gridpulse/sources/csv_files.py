"""Headered CSV: the delivered feed files and exported tables."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.schemas import ACTIVITY_COLUMNS, FEED_SCHEMA


#: How tables are exported: any text survives, with quotes, line breaks and outer spaces,
#: empty text differs from NULL, and instants keep their microseconds.
EXPORT_FORMAT = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: What Spark's parser puts in place of an empty field before it becomes NULL; must not be a text of its own.
_NO_VALUE = "\ufdd0 no value \ufdd1"


def read_csv(spark: SparkSession, path, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV (a file, a folder of part files, or a list of them), as :func:`write_csv` writes it.

    With a schema, columns are typed as declared and the header must name
    them in order (``enforceSchema`` off), so a reordered or renamed header
    fails the read instead of shifting values into the wrong columns. Without
    one, types are inferred. Empty fields read as NULL and ``NaN`` as NaN.

    A text may hold line breaks, so one task reads a whole file. Where none
    does (see :func:`has_line_breaks`), say so, and many tasks share a large file.
    """
    reader = spark.read.options(**EXPORT_FORMAT | {"emptyValue": "", "nullValue": _NO_VALUE})
    reader = reader.option("multiLine", line_breaks)
    if schema is not None:
        return checked_header(reader).schema(schema).csv(path)
    return reader.option("header", True).option("mode", "FAILFAST").option("inferSchema", True).csv(path)


def relative_file_name(root: str, path: str = "_metadata.file_path"):
    """Column: the row's source file path relative to ``root``, as it is on disk.

    Spark gives paths percent-encoded; a plus sign in them stands for itself.
    """
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, "^.*?" + _regex_quote(marker) + "/(.*)$", 1)


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_name`` of every delivered CSV file below ``root``; contents are not read."""
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
        .load(root.rstrip("/"))
    )
    return listed.select(relative_file_name(root).alias("file_name"))


def feed_columns(df: DataFrame, root: str) -> DataFrame:
    """Feed rows read from files below ``root`` with ``file_name`` (path
    relative to ``root``) and ``received_at`` (the file's modification time,
    i.e. when it landed) attached."""
    return df.select(
        *FEED_SCHEMA.fieldNames(),
        relative_file_name(root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def checked_header(reader):
    """Options for headered CSV whose header must equal the declared schema.

    Every column is parsed, whatever is selected: otherwise Spark compares only
    the selected part of the header, and a count would accept any file.
    """
    return reader.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False).option(
        "columnPruning", False
    )


def read_feed_csv(
    spark: SparkSession, root: str, arrivals: DataFrame | None = None, files: list[str] | None = None
) -> DataFrame:
    """Read delivered feed files below ``root`` into the activity shape.

    Files are headered CSV with the eight feed columns, read with the
    declared feed schema (no inference; a header that lacks, adds or
    reorders a column fails the read). Each row gets ``file_name``, its
    file's path relative to ``root``, and ``received_at``: from ``arrivals``
    (``file_name``, ``received_at``; one row per delivered file) when given,
    else the file's modification time. A file that ``arrivals`` lacks is an
    error. ``files`` limits the read to these files, named relative to ``root``.
    """
    root = root.rstrip("/")
    paths = [root] if files is None else [f"{root}/{name}" for name in files]
    raw = checked_header(spark.read).option("recursiveFileLookup", True).schema(FEED_SCHEMA).csv(paths)
    rows = feed_columns(raw, root)
    if arrivals is None:
        return rows.select(*ACTIVITY_COLUMNS)
    known = arrivals.select("file_name", "received_at", F.lit(True).alias("_known"))
    missing = F.raise_error(F.concat(F.lit("no arrival time for "), "file_name")).cast("boolean")
    joined = rows.drop("received_at").join(known, "file_name", "left").where(F.coalesce("_known", missing))
    return joined.select(*ACTIVITY_COLUMNS)


def _regex_quote(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV part files to ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**EXPORT_FORMAT).option("header", True).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text of the table, or a column name, holds a line break."""
    texts = [df[f"`{field.name}`"] for field in df.schema if isinstance(field.dataType, T.StringType)]
    if any(mark in name for name in df.columns for mark in "\r\n"):
        return True
    if not texts:
        return False
    broken = [F.coalesce(F.max(text.contains("\n") | text.contains("\r")), F.lit(False)) for text in texts]
    return any(df.agg(*broken).first())


def write_single_csv(df: DataFrame, path: str) -> None:
    """As :func:`write_csv`, but exactly one part file."""
    write_csv_files(df, path, 1)


def write_csv_files(df: DataFrame, path: str, files: int) -> None:
    """As :func:`write_csv`, but as this many part files, with the rows spread evenly.

    There are fewer files only if there are fewer rows. On local and mounted file
    systems no task handles a whole file: the rows are written as pieces, which are
    then copied to their places in the files, and an earlier export is replaced once
    these are complete. Other file systems cannot write to a place, so there one task
    writes each file.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getUri().getScheme() != "file":
        write_csv(rebalance(df, files), path)
        return
    folder = system.makeQualified(where).toUri().getPath()
    made = f"-{uuid.uuid4().hex}"  # beside the export, until it is complete
    number = f"file{made}"
    for rows in (df, df.repartition(1)):  # short partitions may leave a file without rows; one partition does not
        dealt = rows.withColumn(number, F.monotonically_increasing_id() % files)
        dealt.write.mode("overwrite").options(**EXPORT_FORMAT).partitionBy(number).csv(f"{path}{made}/pieces")
        pieces = sorted(Path(f"{folder}{made}/pieces").glob(f"{number}=*"))
        if len(pieces) == files:
            break
    nothing = df.where(F.lit(False))
    write_csv(nothing, f"{path}{made}/header")
    header = next(Path(f"{folder}{made}/header").glob("part-*")).read_bytes()
    joined = _join_pieces(spark, header, pieces)
    write_csv(nothing, path)
    if joined:
        empty = next(Path(folder).glob("part-*"))
        empty.with_name(f".{empty.name}.crc").unlink(missing_ok=True)
        empty.unlink()
        for i, file in enumerate(joined):
            file.rename(empty.with_name(empty.name.replace("part-00000", f"part-{i:05d}")))
    shutil.rmtree(f"{folder}{made}")


def _join_pieces(spark: SparkSession, header: bytes, folders: list[Path]) -> list[Path]:
    """One file for each folder: the header and all pieces in it, each copied by a task of its own."""
    files, places = [], []
    for folder in folders:
        files.append(folder / "_joined")
        files[-1].write_bytes(header)
        end = len(header)
        for piece in folder.glob("part-*"):
            places.append((str(piece), str(files[-1]), end))
            end += piece.stat().st_size

    def copy(place: tuple[str, str, int]) -> None:
        with open(place[0], "rb") as piece, open(place[1], "r+b") as file:
            file.seek(place[2])
            shutil.copyfileobj(piece, file, 1 << 20)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    return files


def rebalance(df: DataFrame, partitions: int | None = 10) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions; ``None`` keeps
    the input partitioning and avoids the shuffle."""
    return df if partitions is None else df.repartition(partitions)
