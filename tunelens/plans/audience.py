"""Audience reports over a folder of tables: peaks, rolling reach, session lengths, the summary cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import audience as A
from tunelens.operators.events import listening_sessions
from tunelens.operators.skew import hot_keys
from tunelens.plans.events import LISTENING_SESSIONS_SQL
from tunelens.plans.listening import AGE_BAND_SQL, GENDER_PREFIX_SQL, LISTENS_CTE
from tunelens.sources.kept import batch_path
from tunelens.sources.tables import publish, read_tables, run_folder, stored


def peak_artist_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people who heard an artist at one moment, for each hour; shows events that draw a crowd."""
    plays, songs = read_tables(spark, tables_dir, "plays", "songs")
    return A.peak_audience(plays, songs, hot_songs=hot_keys(plays, "song_id"))


PEAK_ARTIST_AUDIENCE_SQL = """WITH heard AS (
    SELECT DISTINCT s.artist_name, p.msno, p.played_at AS a, p.played_at + s.song_length * INTERVAL 1 MILLISECOND AS b
    FROM plays p JOIN songs s ON p.song_id = s.song_id
    WHERE s.artist_name IS NOT NULL AND p.played_at IS NOT NULL AND s.song_length > 0
), hourly AS (
    SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
    FROM heard
), moments AS (SELECT DISTINCT artist_name, hour_start, greatest(a, hour_start) AS peak_at FROM hourly),
counted AS (
    SELECT m.artist_name, m.hour_start, count(DISTINCT h.msno) AS peak_listeners, m.peak_at
    FROM moments m JOIN hourly h ON m.artist_name = h.artist_name AND m.hour_start = h.hour_start
         AND h.a <= m.peak_at AND h.b > m.peak_at
    GROUP BY m.artist_name, m.hour_start, m.peak_at
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY artist_name, hour_start ORDER BY peak_listeners DESC, peak_at) = 1"""


def add_daily_listeners(spark: SparkSession, plays: DataFrame, songs: DataFrame, path: str, batch_id: int) -> None:
    """Adds a batch of plays to the daily listener summaries under ``path``.

    Only the batch is read. Late plays join the summary of the day they were played; a batch that runs
    again replaces its own part.
    """
    A.daily_listener_sketches(plays, songs).write.mode("overwrite").parquet(batch_path(path, batch_id))


def rolling_listeners(spark: SparkSession, path: str) -> DataFrame:
    """Listeners of each genre over 28 days, for every day, from the summaries under ``path`` alone."""
    return A.rolling_listeners(spark.read.parquet(path).select("day", "genre_ids", "listeners"))


def rolling_listeners_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated listeners of each genre over the last 28 days, for every day."""
    path = run_folder(spark, "daily_listeners")
    add_daily_listeners(spark, *read_tables(spark, tables_dir, "plays", "songs"), path, 0)
    return rolling_listeners(spark, path)


def session_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long male and female listeners of each age band listen at a time."""
    plays, history = read_tables(spark, tables_dir, "plays", "member_history")
    return A.session_length_percentiles(listening_sessions(plays), history)


#: Every session's length with its cohort, for checking the percentiles.
SESSION_LENGTHS_SQL = f"""WITH sessions AS ({LISTENING_SESSIONS_SQL}), dated AS (
    SELECT s.*, h.bd, h.gender FROM sessions s JOIN member_history h ON s.msno = h.msno AND h.valid_from <= s.session_start
    WHERE s.plays >= 2
    QUALIFY row_number() OVER (PARTITION BY s.msno, s.session_start ORDER BY h.valid_from DESC, h.change_id DESC) = 1
)
SELECT {GENDER_PREFIX_SQL} AS cohort, {AGE_BAND_SQL} AS age_band,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds
FROM dated WHERE {GENDER_PREFIX_SQL} IS NOT NULL AND {AGE_BAND_SQL} IS NOT NULL"""


def listening_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``listening_cube``: plays and distinct listeners by genre, language, gender and age band.

    It holds every combination of these and every total over them, so reports on cohorts need not read
    the plays again. Each run replaces the one before.
    """
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    cube = A.audience_cube(plays, members, songs, hot_songs=hot_keys(plays, "song_id"))
    return publish(cube.select("level", *A.CUBE_DIMENSIONS, "plays", "listeners"), "listening_cube")


LISTENING_CUBE_SQL = f"""WITH {LISTENS_CTE},
rows AS (SELECT genre_ids, language, {GENDER_PREFIX_SQL} AS cohort, {AGE_BAND_SQL} AS band, msno FROM listens)
SELECT concat_ws('+', CASE WHEN grouping(genre_ids) = 0 THEN 'genre_ids' END,
                 CASE WHEN grouping(language) = 0 THEN 'language' END,
                 CASE WHEN grouping(cohort) = 0 THEN 'gender' END,
                 CASE WHEN grouping(band) = 0 THEN 'age_band' END) AS level,
       genre_ids, language, cohort AS gender, band AS age_band, count(*) AS plays, count(DISTINCT msno) AS listeners
FROM rows GROUP BY CUBE (genre_ids, language, cohort, band)"""


def genre_gap_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which genres male and female tastes truly differ, with the uncertainty of each gap."""
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    return A.genre_gap(plays, members, songs, hot_songs=hot_keys(plays, "song_id"))


GENRE_GAP_BY_GENDER_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {GENDER_PREFIX_SQL} AS cohort, msno, genre_ids, count(*) AS x FROM listens GROUP BY ALL),
n AS (SELECT cohort, msno, sum(x) AS n FROM x WHERE cohort IS NOT NULL GROUP BY cohort, msno),
g AS (SELECT DISTINCT genre_ids FROM x WHERE cohort IS NOT NULL),
p AS (
    SELECT g.genre_ids, n.cohort, n.msno, n.n, coalesce(x.x, 0) AS x,
           sum(coalesce(x.x, 0)) OVER (PARTITION BY g.genre_ids, n.cohort) / sum(n.n) OVER (PARTITION BY g.genre_ids, n.cohort) AS p
    FROM g CROSS JOIN n
    LEFT JOIN x ON x.cohort = n.cohort AND x.msno = n.msno AND x.genre_ids IS NOT DISTINCT FROM g.genre_ids
), v AS (
    SELECT genre_ids, cohort, any_value(p) AS p,
           CASE WHEN count(*) > 1 THEN count(*) / (count(*) - 1) * sum((x - p * n) ** 2) / sum(n) ** 2 END AS v
    FROM p GROUP BY genre_ids, cohort
), s AS (
    SELECT genre_ids, max(p) FILTER (cohort = 'male') AS male_share, max(p) FILTER (cohort = 'female') AS female_share,
           sqrt(max(v) FILTER (cohort = 'male') + max(v) FILTER (cohort = 'female')) AS standard_error
    FROM v GROUP BY genre_ids
)
SELECT *, CASE WHEN standard_error > 0 THEN (female_share - male_share) / standard_error END AS z FROM s"""


def listens_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many plays the listens join drops or multiplies, by what their keys meet.

    The table ``unmatched_plays`` holds the plays that give no listens row, with the reason.
    """
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    matches = stored(A.join_matches(plays, members, songs), "join_matches")
    lost = matches.where("listens = 0").select(
        F.col("msno").alias("m"), F.col("song_id").alias("s"), "member_match", "song_match"
    )
    same = F.col("msno").eqNullSafe(F.col("m")) & F.col("song_id").eqNullSafe(F.col("s"))
    publish(plays.join(lost, same).drop("m", "s"), "unmatched_plays")
    return matches.groupBy("member_match", "song_match").agg(F.sum("plays").alias("plays"), F.sum("listens").alias("listens"))


LISTENS_JOIN_AUDIT_SQL = """WITH m AS (SELECT msno, count(*) AS n FROM members GROUP BY msno),
s AS (SELECT song_id, count(*) AS n FROM songs GROUP BY song_id)
SELECT CASE WHEN p.msno IS NULL THEN 'no key' WHEN m.n IS NULL THEN 'none' WHEN m.n = 1 THEN 'one' ELSE 'several' END AS member_match,
       CASE WHEN p.song_id IS NULL THEN 'no key' WHEN s.n IS NULL THEN 'none' WHEN s.n = 1 THEN 'one' ELSE 'several' END AS song_match,
       count(*) AS plays, coalesce(sum(m.n * s.n), 0)::BIGINT AS listens
FROM plays p LEFT JOIN m ON p.msno = m.msno LEFT JOIN s ON p.song_id = s.song_id GROUP BY 1, 2"""
