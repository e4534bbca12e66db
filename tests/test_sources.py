"""Round trips through the text sources and sinks, including path-exists and overwrite behaviour.

The rows written here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from tunelens.sources import text as T
from tunelens.sources.schemas import SONG_GENRES, SONG_TITLES


def test_delimited_round_trip_keeps_nulls_and_empty_text(spark, tmp_path):
    rows = [("s1", 3, "A"), ("s2", None, ""), ("s3", -7, None), (None, 0, "B")]
    df = spark.createDataFrame(rows, SONG_GENRES)
    out = str(tmp_path / "genres")
    T.write_delimited(df, out)
    back = T.read_delimited(spark, out, SONG_GENRES, name="genres_back")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert spark.sql("SELECT count(*) FROM genres_back WHERE songgenre IS NULL").first()[0] == 1
    with pytest.raises(Exception):
        T.write_delimited(df, out)
    T.write_delimited(df.limit(1), out, mode="overwrite")
    assert T.read_delimited(spark, out, SONG_GENRES).count() == 1


def test_lines_round_trip_and_single_file(spark, tmp_path):
    lines = spark.createDataFrame([("b,2",), ("a,1",), ("a b,1",)], "value string")
    out = str(tmp_path / "lines")
    T.write_lines(T.sorted_lines(lines), out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines() == ["a b,1", "a,1", "b,2"]
    assert sorted(r.value for r in T.read_lines(spark, out).collect()) == ["a b,1", "a,1", "b,2"]
    with pytest.raises(Exception):
        T.write_lines(lines, out)


def test_csv_with_inferred_types(spark, tmp_path):
    df = spark.createDataFrame([("s1", 3), ("s2", None)], "song_id string, plays int")
    out = str(tmp_path / "csv")
    T.write_csv(df, out)
    back = T.read_csv(spark, out)
    assert dict(back.dtypes)["plays"] == "int"
    assert sorted(map(tuple, back.collect()), key=str) == [("s1", 3), ("s2", None)]


def test_select_fields(spark):
    lines = spark.createDataFrame([("S1,Home,1999",), ("S2",)], "value string")
    picked = T.select_fields(lines, ["songid", "songtitle"])
    assert [tuple(r) for r in picked.orderBy("songid").collect()] == [("S1", "Home"), ("S2", None)]
    assert T.delimited_table(lines, SONG_TITLES).schema == SONG_TITLES


def test_runs_write_under_the_session_checkpoint_folder(spark):
    from tunelens.sources.tables import run_folder, storage_root

    root = storage_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(f"{root}/job/") and second.startswith(f"{root}/job/") and first != second
