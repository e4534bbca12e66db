"""Shared pieces of the corpus operators: reading tables, word arrays, rows kept apart from new columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.sources.tables import run_folder, table_path

#: Characters besides the blank that separate words: tab, line feed, vertical tab, form feed, return.
OTHER_BREAKS = "\t\n\x0b\x0c\r"
#: Name of the struct that carries an input row through an operator, so that no column name can clash.
ROW = "_input_row"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared storage folder and read back.

    Later steps start from files that outlive any executor, and the planner knows their size.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def blanks_only(text: Column) -> Column:
    """``text`` (null: empty) with every word separator turned into a blank; positions stay the same."""
    plain = F.coalesce(text, F.lit(""))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_BREAKS, plain)


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than blank, tab and line breaks. Null has none."""
    return F.array_remove(F.split(blanks_only(text), " "), "")


def row_of(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """One struct column that holds each row of ``df``, or only the named columns."""
    return F.struct(*[F.col(f"`{c}`") for c in (df.columns if columns is None else columns)]).alias(ROW)


def unpack(df: DataFrame, into: str, value: Column) -> DataFrame:
    """The rows that ``row_of`` stored plus the column ``into``; an input column of that name is replaced."""
    fields = [f.name for f in df.schema[ROW].dataType.fields if f.name.lower() != into.lower()]
    return df.select(*[F.col(ROW)[name].alias(name) for name in fields], value.alias(into))
