"""Catalog jobs over a folder of tables: raw lines in, cleaned tables, joins and exports out.

Inputs are the raw line tables ``pair_lines``, ``song_lines``, ``genre_lines`` and
``audio_lines`` (one ``value`` per line). Jobs that write files take an output folder and return a
small summary; the ``(spark, tables_dir)`` reports run the job into a fresh folder under the
session's shared storage and return the resulting rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.text import split_fields
from tunelens.operators import catalog as C
from tunelens.operators.matching import song_links
from tunelens.sources import kept
from tunelens.sources.schemas import SONG_TITLES, TITLE_GENRES
from tunelens.sources.tables import name_run, publish, read_table, run_folder
from tunelens.sources.text import read_delimited, read_lines, write_delimited, write_lines

# ---------------------------------------------------------------- pair cleaning


@dataclass(frozen=True)
class PairJob:
    output: str
    malformed: int


def run_pair_cleaning(lines: DataFrame, out_path: str, single_file: bool = False) -> PairJob:
    """Writes the distinct ``songid,songtitle`` pairs of raw lines as sorted text; counts malformed lines.

    The lines are range-partitioned by their sort order, so the part files read in name order are
    in ascending byte order. ``single_file`` writes one file through one task instead.
    """
    write_lines(C.pair_lines_out(C.distinct_pairs(lines)), out_path, single_file=single_file)
    return PairJob(out_path, C.malformed_pairs(lines).count())


def read_pair_output(spark: SparkSession, path: str) -> DataFrame:
    """Pairs read back from written ``songid,songtitle`` lines (the id never holds a comma)."""
    parts = F.split(F.col("value"), ",", 2)
    return read_lines(spark, path).select(F.get(parts, 0).alias("songid"), F.get(parts, 1).alias("songtitle"))


def dedup_title_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole pair-cleaning job on ``pair_lines``: the distinct pairs, as written and read back.

    The table ``dedup_title_pairs_summary`` says where they are and how many lines were malformed.
    """
    out = run_folder(spark, "dedup_title_pairs")
    job = run_pair_cleaning(read_table(spark, tables_dir, "pair_lines"), out)
    summary = spark.createDataFrame([(job.output, job.malformed)], "output string, malformed long")
    publish(summary, "dedup_title_pairs_summary")
    return read_pair_output(spark, out)


def malformed_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pair lines with fewer than two fields, with their field count."""
    return C.malformed_pairs(read_table(spark, tables_dir, "pair_lines"))


PAIR_FIELDS_CTE = r"""pf AS (
    SELECT value, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM pair_lines
)"""

DEDUP_TITLE_PAIRS_SQL = f"WITH {PAIR_FIELDS_CTE} SELECT DISTINCT f[1] AS songid, f[2] AS songtitle FROM pf WHERE len(f) >= 2"

MALFORMED_PAIR_LINES_SQL = f"WITH {PAIR_FIELDS_CTE} SELECT value, CAST(len(f) AS INT) AS fields FROM pf WHERE len(f) < 2"


# ---------------------------------------------------------------- incremental pair merge


@dataclass(frozen=True)
class BatchResult:
    batch_id: int
    lines: int
    malformed: int
    added: int


def merge_pair_batch(spark: SparkSession, kept_path: str, lines: DataFrame, batch_id: int) -> BatchResult:
    """Merges one batch of raw pair lines into the kept table of distinct pairs.

    Re-running a batch id replaces that batch's own rows; pairs already kept by another batch are
    not added again, so a re-applied batch changes nothing. Malformed lines are counted.
    """
    pairs = C.distinct_pairs(lines).persist()
    try:
        added = kept.append_new(spark, kept_path, pairs, batch_id, ["songid", "songtitle"]).count()
    finally:
        pairs.unpersist()
    n = F.size(split_fields("value"))
    counts = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(n < 2).alias("malformed")).first()
    return BatchResult(batch_id, counts["lines"], counts["malformed"], added)


def create_pair_table(spark: SparkSession, kept_path: str) -> None:
    """Creates an empty kept table of (songid, songtitle) pairs."""
    kept.create_kept(spark, kept_path, SONG_TITLES)


def incremental_title_pairs_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges ``pair_lines`` into a kept pair table, then applies it once more; returns the table.

    The second application stands for a batch re-sent after a restart and adds nothing.
    """
    path = run_folder(spark, "title_pairs")
    create_pair_table(spark, path)
    lines = read_table(spark, tables_dir, "pair_lines")
    merge_pair_batch(spark, path, lines, 0)
    merge_pair_batch(spark, path, lines, 1)
    return kept.read_kept(spark, path)


# ---------------------------------------------------------------- record cleaning


@dataclass(frozen=True)
class RecordJob:
    output: str
    malformed: int


def run_record_cleaning(
    lines: DataFrame, out_path: str, with_title: bool = False, mode: str = "errorifexists"
) -> RecordJob:
    """Writes distinct cleaned song records as comma-joined text lines; counts malformed lines."""
    records = C.clean_song_records(lines, with_title=with_title)
    write_lines(C.record_lines(records), out_path, mode=mode)
    malformed = C.song_line_status(lines, with_title).where(F.col("status").isin(*C.MALFORMED)).count()
    return RecordJob(out_path, malformed)


def read_record_output(spark: SparkSession, path: str, with_title: bool = False) -> DataFrame:
    """Cleaned records read back from written lines (no field of a record holds a comma)."""
    names = list(C.RECORD_FIELDS) + (["title"] if with_title else [])
    parts = F.split(F.col("value"), ",", -1)
    return read_lines(spark, path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def clean_song_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole record-cleaning job on ``song_lines``: distinct cleaned records, as written and read back."""
    out = run_folder(spark, "clean_song_records")
    run_record_cleaning(read_table(spark, tables_dir, "song_lines"), out)
    return read_record_output(spark, out)


def clean_song_records_with_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record cleaning that also keeps the unwrapped title (field 16)."""
    return C.clean_song_records(read_table(spark, tables_dir, "song_lines"), with_title=True)


def malformed_song_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw song lines the cleaning job cannot read, with the reason."""
    return C.malformed_song_lines(read_table(spark, tables_dir, "song_lines"))


def _song_status_sql(with_title: bool) -> str:
    title = (
        "WHEN length(f[17]) < 3 OR f[17] IS NULL THEN 'short record'" if with_title else ""
    )
    return rf"""sf AS (
    SELECT value, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM song_lines
), st AS (
    SELECT value, f, CASE
        WHEN len(f) <= 6 THEN 'missing field' WHEN f[7] = '' THEN 'dropped'
        WHEN len(f) <= 7 THEN 'missing field' WHEN f[8] = '' THEN 'dropped'
        WHEN len(f) <= 8 THEN 'missing field' WHEN f[9] = '' THEN 'dropped'
        WHEN len(f) < 16 OR length(f[6]) < 3 OR length(f[8]) < 3 THEN 'short record'
        {title}
        ELSE 'ok' END AS status
    FROM sf
)"""


_RECORD_SELECT_SQL = r"""regexp_replace(substring(f[6], 3, length(f[6]) - 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artistname,
    f[7] AS latitude, substring(f[8], 3, length(f[8]) - 3) AS location, f[9] AS longitude, f[11] AS duration,
    f[12] AS keysignature, f[13] AS keysignatureconfidence, f[14] AS tempo, f[15] AS timesignature,
    f[16] AS timesignatureconfidence"""

CLEAN_SONG_RECORDS_SQL = f"""WITH {_song_status_sql(False)}
SELECT DISTINCT {_RECORD_SELECT_SQL} FROM st WHERE status = 'ok'"""

CLEAN_SONG_RECORDS_WITH_TITLE_SQL = f"""WITH {_song_status_sql(True)}
SELECT DISTINCT {_RECORD_SELECT_SQL}, substring(f[17], 3, length(f[17]) - 3) AS title FROM st WHERE status = 'ok'"""

MALFORMED_SONG_LINES_SQL = f"""WITH {_song_status_sql(False)}
SELECT value, status AS reason FROM st WHERE status IN ('missing field', 'short record')"""


# ---------------------------------------------------------------- declared tables and joins


def title_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pair_lines`` read as the declared (songid, songtitle) table."""
    return C.title_table(read_table(spark, tables_dir, "pair_lines"))


def genre_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre_lines`` read as the declared (songid, songgenre int, artistname) table."""
    return C.genre_table(read_table(spark, tables_dir, "genre_lines"))


def audio_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``audio_lines`` read as the declared eleven-column audio summary table."""
    return C.audio_table(read_table(spark, tables_dir, "audio_lines"))


def title_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song titles joined to their genres and artists on the song id."""
    return C.title_genres(title_table(spark, tables_dir), genre_table(spark, tables_dir))


def title_genre_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title genres with the locations of audio rows whose title matches ignoring case."""
    return C.title_genre_locations(
        title_table(spark, tables_dir), genre_table(spark, tables_dir), audio_table(spark, tables_dir)
    )


def run_title_genres_export(
    spark: SparkSession, tables_dir: str, out_path: str, mode: str = "errorifexists"
) -> None:
    """Declares the title and genre tables over raw text, joins them, and writes ``out_path``.

    Lines are fields joined by commas, null written as ``\\N``, no quotes and no header.
    ``mode="overwrite"`` replaces the folder instead of adding to it; by default an existing
    folder is an error.
    """
    write_delimited(title_genres(spark, tables_dir), out_path, mode=mode)


def title_genres_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole catalog export job; returns the exported rows.

    The view ``title_genres_export`` shows the lines of the latest export.
    """
    out = run_folder(spark, "title_genres_export")
    run_title_genres_export(spark, tables_dir, out)
    name_run(spark, "title_genres_export", out, "text")
    return read_delimited(spark, out, TITLE_GENRES)


@dataclass(frozen=True)
class CatalogBuild:
    output: str
    rows: str
    malformed_pairs: int
    malformed_songs: int


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title pairs x genre rows x cleaned records with a matching title (ignoring case)."""
    lines = read_table(spark, tables_dir, "pair_lines")
    pairs = C.distinct_pairs(lines)
    genres = genre_table(spark, tables_dir)
    places = C.clean_song_records(read_table(spark, tables_dir, "song_lines"), with_title=True)
    hot = C.common_titles(C.pair_titles(lines))
    return C.title_genre_locations(pairs, genres, places, hot_titles=hot)


def run_catalog_build(
    spark: SparkSession, tables_dir: str, out_path: str, mode: str = "errorifexists"
) -> CatalogBuild:
    """One run from raw catalog lines to the exported table; malformed lines are counted, not fatal.

    The joined rows are computed once and kept as parquet in a new folder under the shared
    storage (``rows`` of the result), which also cuts the lineage of the join; the text export is
    written from them. ``mode="overwrite"`` replaces an earlier export; by default an existing
    folder is an error.
    """
    rows_path = run_folder(spark, "catalog_rows")
    catalog_rows(spark, tables_dir).write.parquet(rows_path)
    write_delimited(spark.read.parquet(rows_path), out_path, mode=mode)
    song_status = C.song_line_status(read_table(spark, tables_dir, "song_lines"), with_title=True)
    return CatalogBuild(
        out_path,
        rows_path,
        C.malformed_pairs(read_table(spark, tables_dir, "pair_lines")).count(),
        song_status.where(F.col("status").isin(*C.MALFORMED)).count(),
    )


def catalog_build_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to an export of (songtitle, songgenre, artistname, location); returns the rows.

    The view ``catalog_build`` shows the lines of the latest export.
    """
    build = run_catalog_build(spark, tables_dir, run_folder(spark, "catalog_build"))
    name_run(spark, "catalog_build", build.output, "text")
    return spark.read.parquet(build.rows)


def song_master_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``song_master_catalog``: one record per song from the title, genre and record feeds.

    Joins on it multiply nothing. Song lines that cannot be read are counted by reason in the table
    ``song_master_malformed``.
    """
    lines = read_table(spark, tables_dir, "song_lines")
    publish(C.malformed_song_lines(lines).groupBy("reason").count(), "song_master_malformed")
    master = C.song_master(title_table(spark, tables_dir), genre_table(spark, tables_dir), lines)
    return publish(master, "song_master_catalog")


def catalog_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that would gain, lose or change their artist if cleaned records replaced the genre feed."""
    old = C.usual_artists(genre_table(spark, tables_dir))
    new = C.usual_artists(C.record_artists(read_table(spark, tables_dir, "song_lines")))
    return C.artist_changes(old, new)


def audio_song_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songs each audio summary belongs to, with one typing error allowed in title or artist."""
    return song_links(
        title_table(spark, tables_dir), genre_table(spark, tables_dir), audio_table(spark, tables_dir)
    )


def _declared_sql(table: str, fields: list[tuple[str, str]]) -> str:
    cols = []
    for i, (name, kind) in enumerate(fields, start=1):
        raw = f"f[{i}]"
        if kind == "int":
            cols.append(f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END AS {name}")
        elif kind == "float":
            cols.append(
                rf"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({raw} AS FLOAT) END AS {name}"
            )
        else:
            cols.append(rf"CASE WHEN {raw} = '\N' THEN NULL ELSE {raw} END AS {name}")
    return f"SELECT {', '.join(cols)} FROM (SELECT string_split(value, ',') AS f FROM {table})"


TITLE_TABLE_SQL = _declared_sql("pair_lines", [("songid", "text"), ("songtitle", "text")])
GENRE_TABLE_SQL = _declared_sql("genre_lines", [("songid", "text"), ("songgenre", "int"), ("artistname", "text")])
AUDIO_TABLE_SQL = _declared_sql(
    "audio_lines",
    [("artistname", "text"), ("latitude", "float"), ("location", "text"), ("longitude", "float")]
    + [(n, "float") for n in ("duration", "keysignature", "keysignatureconfidence", "tempo")]
    + [("timesignature", "float"), ("timesignatureconfidence", "float"), ("title", "text")],
)

TITLE_GENRES_SQL = f"""SELECT t.songtitle, g.songgenre, g.artistname
FROM ({TITLE_TABLE_SQL}) t JOIN ({GENRE_TABLE_SQL}) g ON t.songid = g.songid"""

TITLE_GENRE_LOCATIONS_SQL = f"""SELECT t.songtitle, g.songgenre, g.artistname, a.location
FROM ({TITLE_TABLE_SQL}) t JOIN ({GENRE_TABLE_SQL}) g ON t.songid = g.songid
JOIN ({AUDIO_TABLE_SQL}) a ON lower(t.songtitle) = lower(a.title)"""

CATALOG_BUILD_FROM_RAW_SQL = f"""WITH {PAIR_FIELDS_CTE}, {_song_status_sql(True)},
p AS (SELECT DISTINCT f[1] AS songid, f[2] AS songtitle FROM pf WHERE len(f) >= 2),
r AS (SELECT DISTINCT {_RECORD_SELECT_SQL}, substring(f[17], 3, length(f[17]) - 3) AS title FROM st WHERE status = 'ok')
SELECT p.songtitle, g.songgenre, g.artistname, r.location
FROM p JOIN ({GENRE_TABLE_SQL}) g ON p.songid = g.songid JOIN r ON lower(p.songtitle) = lower(r.title)"""

SONG_MASTER_CATALOG_SQL = f"""WITH {_song_status_sql(False)},
facts AS (
    SELECT songid, 'title' AS name, songtitle AS value, NULL AS number FROM ({TITLE_TABLE_SQL})
    UNION ALL SELECT songid, 'genre', CAST(songgenre AS VARCHAR), songgenre FROM ({GENRE_TABLE_SQL})
    UNION ALL SELECT songid, 'artist', artistname, NULL FROM ({GENRE_TABLE_SQL})
    UNION ALL SELECT f[2], 'place', substring(f[8], 3, length(f[8]) - 3), NULL FROM st WHERE status = 'ok'
), ranked AS (
    SELECT songid, name, value, number, row_number() OVER (PARTITION BY songid, name ORDER BY count(*) DESC, number, value) AS rank
    FROM facts WHERE value <> '' GROUP BY songid, name, value, number
)
SELECT i.songid, max(value) FILTER (name = 'title' AND rank = 1) AS songtitle,
       max(number) FILTER (name = 'genre' AND rank = 1) AS songgenre,
       max(value) FILTER (name = 'artist' AND rank = 1) AS artistname,
       max(value) FILTER (name = 'place' AND rank = 1) AS location, coalesce(max(rank) > 1, false) AS conflicting
FROM (SELECT DISTINCT songid FROM facts WHERE songid <> '') i LEFT JOIN ranked r ON i.songid = r.songid
GROUP BY i.songid"""

CATALOG_CHANGE_FEED_SQL = f"""WITH {_song_status_sql(False)},
facts AS (
    SELECT 'old' AS build, songid, artistname FROM ({GENRE_TABLE_SQL})
    UNION ALL SELECT 'new', songid, artistname
    FROM (SELECT f[2] AS songid, {_RECORD_SELECT_SQL} FROM st WHERE status = 'ok')
), usual AS (
    SELECT build, songid, artistname FROM facts WHERE songid <> '' AND artistname <> '' GROUP BY build, songid, artistname
    QUALIFY row_number() OVER (PARTITION BY build, songid ORDER BY count(*) DESC, artistname) = 1
)
SELECT songid, CASE WHEN o.artistname IS NULL THEN 'added' WHEN n.artistname IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.artistname AS old_artist, n.artistname AS new_artist
FROM (FROM usual WHERE build = 'old') o FULL JOIN (FROM usual WHERE build = 'new') n USING (songid)
WHERE o.artistname IS DISTINCT FROM n.artistname"""
