"""Text sources and sinks: lines, headerless delimited tables, and CSV.

Headerless delimited text is not CSV: it has no quoting and no header, ``\\N`` is null, missing or
unparsable fields are null, extra fields are ignored and an empty field stays empty. Spark's CSV
reader would turn empty strings into null and skip blank lines, and its writer would add quotes,
so delimited tables go through the text source and native split expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructType

from tunelens.functions.text import field, join_fields, null_text, parse_float, parse_int, split_all_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in a ``value`` column; only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def delimited_table(lines: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Applies a declared schema to headerless delimited lines (a ``value`` column).

    Fields are taken by position; integer fields must be an optional minus sign and digits,
    float fields an optionally signed decimal number; anything else is null.
    """
    fields = split_all_fields("value") if sep == "," else F.split("value", sep, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = field(fields, i)
        if isinstance(f.dataType, IntegerType):
            cols.append(parse_int(raw).alias(f.name))
        elif isinstance(f.dataType, FloatType):
            cols.append(parse_float(raw).alias(f.name))
        else:
            cols.append(null_text(raw).cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", name: str | None = None
) -> DataFrame:
    """Reads a folder of headerless delimited text under ``schema``, optionally as a named view."""
    df = delimited_table(read_lines(spark, path), schema, sep)
    if name:
        df.createOrReplaceTempView(name)
    return df


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Each row as one unquoted line, fields joined by ``sep`` and null written as ``\\N``."""
    return df.select(join_fields(df.columns, sep).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Writes the rows as unquoted delimited lines (null as ``\\N``, no header).

    ``mode="overwrite"`` replaces the folder; by default an existing folder is an error.
    """
    delimited_lines(df, sep).write.mode(mode).text(path, lineSep="\n")


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Lines in ascending byte order of the whole line (Spark compares strings as UTF-8 bytes)."""
    return lines.orderBy("value")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Writes a ``value`` column as text, one record per line, nothing appended.

    A sorted input is written by range partitions, so the part files read in name order give the
    lines in order. ``single_file`` funnels all rows through one writer task; use it only for
    outputs known to be small.
    """
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path, lineSep="\n")


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Writes CSV that reads back unchanged with ``read_csv``.

    Null is an unquoted empty field and the empty string a quoted one (``""``); values holding
    commas, quotes or line breaks are quoted, quotes doubled; blanks are kept. The default mode
    fails if the folder already exists.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Stand-in a reader gives a quoted empty field, so that it stays apart from null (an unquoted empty
# field); it is mapped back to the empty string right after parsing.
_QUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True) -> DataFrame:
    """Reads CSV written by ``write_csv``; with a schema there is no inference pass.

    Values may span lines (quoted line breaks), quotes are escaped by doubling, an unquoted empty
    field is null and a quoted empty field is the empty string. (A value made of one NUL
    character alone would also read back as the empty string.)
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def select_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fields of split lines by position, named in order, keeping every field."""
    fields = split_all_fields("value")
    return lines.select(*[field(fields, i).alias(n) for i, n in enumerate(names)])
