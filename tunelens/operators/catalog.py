"""Song catalog preparation: cleaning raw lines, declaring delimited tables, and title joins.

Raw lines are split at every comma with no quoting, so a comma inside a value shifts the later
fields; the rules below take the fields where the split puts them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.text import field, lower_text, split_fields, trim_control, unwrap
from tunelens.operators.skew import hot_keys, split_join
from tunelens.sources.schemas import SONG_AUDIO, SONG_GENRES, SONG_TITLES
from tunelens.sources.text import delimited_table

# Status of a raw song line under the record-cleaning rules.
KEEP, DROP, MISSING, SHORT = "ok", "dropped", "missing field", "short record"
MALFORMED = (MISSING, SHORT)

# Positions of the cleaned fields in a raw song line, and the names given to them.
RECORD_FIELDS = {
    "artistname": 5,
    "latitude": 6,
    "location": 7,
    "longitude": 8,
    "duration": 10,
    "keysignature": 11,
    "keysignatureconfidence": 12,
    "tempo": 13,
    "timesignature": 14,
    "timesignatureconfidence": 15,
}
TITLE_FIELD = 16
MIN_FIELDS = 16
MIN_WRAPPED = 3


# ---------------------------------------------------------------- pairs


def pair_fields(lines: DataFrame) -> DataFrame:
    """``(value, fields, n)``: each raw line with its fields after dropping trailing empty ones."""
    return lines.select("value", split_fields("value").alias("fields")).withColumn("n", F.size("fields"))


def distinct_pairs(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """``(songid, songtitle)``: the first two fields of each line, one row per distinct pair.

    A line with fewer than two fields is malformed: ``on_malformed="drop"`` leaves it out,
    ``"error"`` fails the job with the offending line. Text is kept exactly.
    """
    split = pair_fields(lines)
    if on_malformed == "error":
        split = split.withColumn(
            "fields",
            F.when(F.col("n") >= 2, F.col("fields")).otherwise(
                F.raise_error(F.concat(F.lit("malformed pair line: "), F.col("value")))
            ),
        )
    else:
        split = split.where(F.col("n") >= 2)
    return split.select(field(F.col("fields"), 0).alias("songid"), field(F.col("fields"), 1).alias("songtitle")).distinct()


def malformed_pairs(lines: DataFrame) -> DataFrame:
    """``(value, fields)``: lines with fewer than two fields, repeats kept."""
    split = pair_fields(lines)
    return split.where(F.col("n") < 2).select("value", F.col("n").cast("int").alias("fields"))


def pair_lines_out(pairs: DataFrame) -> DataFrame:
    """Pairs as ``songid,songtitle`` lines in ascending byte order of the whole line."""
    return pairs.select(F.concat_ws(",", "songid", "songtitle").alias("value")).orderBy("value")


# ---------------------------------------------------------------- song records


def _song_status(fields: Column, n: Column, with_title: bool) -> Column:
    def f(i: int) -> Column:
        return field(fields, i)

    status = (
        F.when(n <= 6, MISSING)
        .when(f(6) == "", DROP)
        .when(n <= 7, MISSING)
        .when(f(7) == "", DROP)
        .when(n <= 8, MISSING)
        .when(f(8) == "", DROP)
        .when((n < MIN_FIELDS) | (F.length(f(5)) < MIN_WRAPPED) | (F.length(f(7)) < MIN_WRAPPED), SHORT)
    )
    if with_title:
        status = status.when(F.length(f(TITLE_FIELD)) < MIN_WRAPPED, SHORT).when(f(TITLE_FIELD).isNull(), SHORT)
    return status.otherwise(KEEP)


def song_line_status(lines: DataFrame, with_title: bool = False) -> DataFrame:
    """``(value, fields, status)``: each raw song line with the outcome of the cleaning tests.

    Fields 6, 7 and 8 are tested in that order: reaching a missing one makes the line malformed
    (``missing field``), an empty one drops it. A line passing all three needs 16 fields and at
    least three characters in fields 5 and 7 (and in field 16 when the title is kept), else it is
    a ``short record``.
    """
    split = lines.select("value", split_fields("value").alias("fields"))
    return split.withColumn("status", _song_status(F.col("fields"), F.size("fields"), with_title))


def clean_song_records(
    lines: DataFrame, with_title: bool = False, on_malformed: str = "drop", with_count: bool = False
) -> DataFrame:
    """Cleaned song records, one row per distinct record, all values text.

    artistname is field 5 unwrapped (``b'...'``: first two and last characters dropped) and
    stripped of U+0000-U+0020; location is field 7 unwrapped, not stripped; the other fields are
    copied, so '1.0' and '1.00' stay different. ``with_title`` adds field 16 unwrapped as title;
    ``with_count`` adds ``copies``, the number of lines that gave the record.
    """
    checked = song_line_status(lines, with_title)
    if on_malformed == "error":
        checked = checked.withColumn(
            "status",
            F.when(~F.col("status").isin(*MALFORMED), F.col("status")).otherwise(
                F.raise_error(F.concat(F.lit("malformed song line: "), F.col("value")))
            ),
        )
    fields = F.col("fields")
    cols = []
    for name, i in RECORD_FIELDS.items():
        value = field(fields, i)
        if name == "artistname":
            value = trim_control(unwrap(value))
        elif name == "location":
            value = unwrap(value)
        cols.append(value.alias(name))
    if with_title:
        cols.append(unwrap(field(fields, TITLE_FIELD)).alias("title"))
    records = checked.where(F.col("status") == KEEP).select(*cols)
    if with_count:
        names = list(RECORD_FIELDS) + (["title"] if with_title else [])
        return records.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    return records.distinct()


def malformed_song_lines(lines: DataFrame) -> DataFrame:
    """``(value, reason)``: raw song lines the cleaning job cannot read, repeats kept."""
    checked = song_line_status(lines)
    return checked.where(F.col("status").isin(*MALFORMED)).select("value", F.col("status").alias("reason"))


def record_lines(records: DataFrame) -> DataFrame:
    """Cleaned records as comma-joined lines, nothing appended."""
    return records.select(F.concat_ws(",", *records.columns).alias("value"))


# ---------------------------------------------------------------- declared tables and joins


def title_table(lines: DataFrame) -> DataFrame:
    """``(songid, songtitle)`` over headerless delimited lines."""
    return delimited_table(lines, SONG_TITLES)


def genre_table(lines: DataFrame) -> DataFrame:
    """``(songid, songgenre int, artistname)`` over headerless delimited lines."""
    return delimited_table(lines, SONG_GENRES)


def audio_table(lines: DataFrame) -> DataFrame:
    """The eleven-column audio summary (float measures) over headerless delimited lines."""
    return delimited_table(lines, SONG_AUDIO)


def common_titles(titles: DataFrame, col: str = "songtitle") -> list:
    """Lower-cased titles that hold a large share of the rows of ``titles`` (see ``skew.hot_keys``)."""
    return hot_keys(titles.select(lower_text(col).alias("_key")), "_key")


def pair_titles(lines: DataFrame) -> DataFrame:
    """The title field of every readable raw pair line, before deduplication (a cheap scan)."""
    split = pair_fields(lines)
    return split.where(F.col("n") >= 2).select(field(F.col("fields"), 1).alias("songtitle"))


def title_genres(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """``(songtitle, songgenre, artistname)``: titles joined to genres on equal, non-null songid."""
    return titles.join(genres, "songid").select("songtitle", "songgenre", "artistname")


def title_genre_locations(
    titles: DataFrame, genres: DataFrame, places: DataFrame, hot_titles: Sequence[str] | None = None
) -> DataFrame:
    """``(songtitle, songgenre, artistname, location)``: title genres with locations matched by title.

    ``places`` has ``title`` and ``location``. Titles match when equal after full Unicode lower-case
    mapping; the artist is not compared and nothing is trimmed, so every match multiplies. A
    common title yields the product of its matches; the lower-cased titles holding a large share
    of the title rows (``hot_titles``, else found from a sample of ``titles``) are spread over
    many tasks, though the output itself stays that large.
    """
    keyed = titles.join(genres, "songid").withColumn("_key", lower_text("songtitle"))
    located = places.where(F.col("title").isNotNull()).select(
        lower_text("title").alias("_key"), "location"
    )
    hot = common_titles(titles) if hot_titles is None else list(hot_titles)
    return split_join(keyed, located, "_key", hot, ["songid", "songgenre", "artistname"]).select("songtitle", "songgenre", "artistname", "location")


def song_master(titles: DataFrame, genres: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per song id of any feed: ``(songid, songtitle, songgenre, artistname, location, conflicting)``.

    Each column is the id's most frequent value, ties to the smallest; nulls and empty texts don't count.
    ``conflicting`` says that a column had several values to choose from. Equal values are counted
    before the ids meet, so a song repeated very often is a few rows by then.
    """
    readable = song_line_status(lines).where(F.col("status") == KEEP)
    places = readable.select(field(F.col("fields"), 1).alias("songid"), unwrap(field(F.col("fields"), 7)).alias("location"))
    columns = {"songtitle": titles, "songgenre": genres, "artistname": genres, "location": places}
    values = [
        feed.select(
            "songid",
            F.lit(name).alias("name"),
            (F.col(name) if name == "songgenre" else F.lit(None)).cast("int").alias("number"),
            (F.lit(None) if name == "songgenre" else F.col(name)).cast("string").alias("text"),
        )
        for name, feed in columns.items()
    ]
    facts = reduce(DataFrame.union, values).where("songid <> ''")
    counted = facts.groupBy("songid", "name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    usable = F.col("number").isNotNull() | (F.col("text") != "")
    chosen, several = [], []
    for name in columns:
        option = (F.col("name") == name) & usable
        best = F.min(F.when(option, F.struct((-F.col("n")).alias("rank"), "number", "text")))
        chosen.append(best["number" if name == "songgenre" else "text"].alias(name))
        several.append(F.count_if(option) > 1)
    return counted.groupBy("songid").agg(*chosen, reduce(lambda a, b: a | b, several).alias("conflicting"))


def usual_artists(rows: DataFrame) -> DataFrame:
    """``(songid, artistname)``: each song's most frequent artist, ties to the smallest name.

    Nulls and empty texts don't count, and a song without any artist is left out.
    """
    counted = rows.where("songid <> '' AND artistname <> ''").groupBy("songid", "artistname").count()
    usual = F.min(F.struct((-F.col("count")).alias("rank"), "artistname"))
    return counted.groupBy("songid").agg(usual["artistname"].alias("artistname"))


def record_artists(lines: DataFrame) -> DataFrame:
    """``(songid, artistname)`` of every raw song line that gives a cleaned record, repeats kept."""
    fields = F.col("fields")
    readable = song_line_status(lines).where(F.col("status") == KEEP)
    artist = trim_control(unwrap(field(fields, RECORD_FIELDS["artistname"])))
    return readable.select(field(fields, 1).alias("songid"), artist.alias("artistname"))


def artist_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(songid, change, old_artist, new_artist)`` where two builds of ``(songid, artistname)`` differ.

    ``change`` is 'added', 'removed' or 'changed'; applied to the old build, the rows give the new one.
    """
    before, after = (df.withColumnRenamed("artistname", name) for df, name in ((old, "old_artist"), (new, "new_artist")))
    change = (
        F.when(F.col("old_artist").isNull(), "added")
        .when(F.col("new_artist").isNull(), "removed")
        .when(F.col("old_artist") != F.col("new_artist"), "changed")
    )
    both = before.join(after, "songid", "full").withColumn("change", change).where("change is not null")
    return both.select("songid", "change", "old_artist", "new_artist")
