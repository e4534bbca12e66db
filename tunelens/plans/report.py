"""The whole listening-analysis job, and CSV exchange of listening tables.

``listening_report`` assembles every section of the analysis (popularity, cohort plays and shares,
mean ages, listeners and genre diversity, top title words) into one long table of
``(section, cohort, item, value)`` rows. Counts, shares and mean ages are small aggregations of one
listening cube that is written once, so the plays meet the dimension tables once.
``print_report`` shows the report section by section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.cohorts import age_band, gender_prefix
from tunelens.operators import listening as L
from tunelens.operators.ranking import top_k
from tunelens.plans import listening as P
from tunelens.plans import titles as T
from tunelens.sources.schemas import SONG_INFO
from tunelens.sources.tables import read_table, read_tables, run_folder, stored
from tunelens.sources.text import read_csv, write_csv

REPORT_SCHEMA = "section string, cohort string, item string, value double"


def _rows(section: str, df: DataFrame, item: str | None, value: str, cohort: str | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (F.col(cohort) if cohort else F.lit(None)).cast("string").alias("cohort"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        F.col(value).cast("double").alias("value"),
    )


def listening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every section of the listening analysis as ``(section, cohort, item, value)`` rows.

    Play counts, shares and mean ages all come from one listening cube (the plays are joined to
    members and songs once); listener counts and title words have their own passes.
    """
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    cube = stored(L.listening_cube(plays, members, songs), "listening_cube")
    gender, band = gender_prefix(), age_band()
    diverse = P.diverse_listeners(spark, tables_dir)
    languages = top_k(L.cube_totals(cube, ["language"]), "plays", ["language"], 20)
    genres = top_k(L.cube_totals(cube, ["genre_ids"]), "plays", ["genre_ids"], 20)
    sections = [
        _rows("top_languages", languages, "language", "plays"),
        _rows("top_genres", genres, "genre_ids", "plays"),
        _rows("plays_by_gender", L.cube_cohort_plays(cube, "gender_cohort", gender), None, "plays", "cohort"),
        _rows("plays_by_age_band", L.cube_cohort_plays(cube, "age_band", band), None, "plays", "cohort"),
        _rows("genre_share_by_gender", L.cube_share(cube, "gender_cohort", "genre_ids"), "genre_ids", "share", "cohort"),
        _rows("language_share_by_gender", L.cube_share(cube, "gender_cohort", "language"), "language", "share", "cohort"),
        _rows("genre_share_by_age_band", L.cube_share(cube, "age_band", "genre_ids"), "genre_ids", "share", "cohort"),
        _rows("language_share_by_age_band", L.cube_share(cube, "age_band", "language"), "language", "share", "cohort"),
        _rows("mean_age", L.cube_mean_age(cube), None, "mean_age"),
        _rows("mean_age_by_language", L.cube_mean_age(cube, ["language"]), "language", "mean_age"),
        _rows("mean_age_by_genre", L.cube_mean_age(cube, ["genre_ids"]), "genre_ids", "mean_age"),
        _rows("listeners_by_gender", P.listeners_by_gender(spark, tables_dir), None, "listeners", "cohort"),
        _rows("diverse_listeners_over_2", diverse, None, "over_2", "cohort"),
        _rows("diverse_listeners_over_3", diverse, None, "over_3", "cohort"),
        _rows("top_title_words", T.top_title_words(spark, tables_dir), "word", "occurrences", "cohort"),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


def print_report(report: DataFrame, rows_per_section: int | None = None) -> None:
    """Prints every section of a report whole, or only its first ``rows_per_section`` rows."""
    for (section,) in report.select("section").distinct().orderBy("section").collect():
        print(f"== {section}")
        part = report.where(F.col("section") == section).drop("section")
        shown = part.count() if rows_per_section is None else rows_per_section
        part.orderBy(F.asc_nulls_last("cohort"), F.desc("value"), F.asc_nulls_last("item")).show(shown, truncate=False)


def listening_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes song titles as headered CSV to a new folder and reads them back under the declared schema."""
    out = run_folder(spark, "song_info_csv")
    write_csv(read_table(spark, tables_dir, "song_info"), out)
    return read_csv(spark, out, SONG_INFO)


LISTENING_CSV_ROUND_TRIP_SQL = "SELECT song_id, name, isrc FROM song_info"
