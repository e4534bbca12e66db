"""Listening reports over a folder of tables: popularity, cohort shares, ages, listeners, genres.

Every function takes ``(spark, tables_dir)``, reads ``plays``, ``members`` and ``songs`` under
their declared schemas, and returns a lazy DataFrame. Cohorts: gender by prefix ('male%',
'female%', case-sensitive) unless a report says exact; age bands '1-25', '26-50', '51-100'.

Each ``*_SQL`` constant states the same result in plain SQL over tables of the same names; the
tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.cohorts import age_band, gender_exact, gender_prefix
from tunelens.functions.numeric import utc_day, utc_hour_start
from tunelens.operators import listening as L
from tunelens.operators.ranking import sort_by_metric, top_k
from tunelens.operators.skew import hot_keys_for
from tunelens.sources.tables import publish, read_tables

LISTENS_CTE = """listens AS (
    SELECT p.msno, m.bd, m.gender, p.song_id, p.target, s.genre_ids, s.language, p.played_at
    FROM plays p JOIN members m ON p.msno = m.msno JOIN songs s ON p.song_id = s.song_id
)"""

GENDER_PREFIX_SQL = "CASE WHEN gender LIKE 'female%' THEN 'female' WHEN gender LIKE 'male%' THEN 'male' END"
AGE_BAND_SQL = (
    "CASE WHEN bd > 0 AND bd <= 25 THEN '1-25' WHEN bd > 25 AND bd <= 50 THEN '26-50' "
    "WHEN bd > 50 AND bd <= 100 THEN '51-100' END"
)
GENDERS_SQL = "(VALUES ('female', 0), ('male', 1)) AS c(cohort, pos)"
BANDS_SQL = "(VALUES ('1-25', 0), ('26-50', 1), ('51-100', 2)) AS c(cohort, pos)"


def _base(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    return plays, members, songs


# ---------------------------------------------------------------- row-level joins


def listens_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with its listener's age and gender and its song's genre and language (lazy).

    Listeners and songs that hold a large share of the plays are found from a sample first and
    spread over many tasks in the joins.
    """
    plays, members, songs = _base(spark, tables_dir)
    hot = hot_keys_for(plays, ["msno", "song_id"])
    return L.listens(plays, members, songs, hot_listeners=hot["msno"], hot_songs=hot["song_id"])


def listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``listens``, written anew; each run replaces the one before.

    Downstream work reads the written table instead of joining the plays again.
    """
    return publish(listens_rows(spark, tables_dir), "listens")


LISTENS_SQL = f"WITH {LISTENS_CTE} SELECT msno, bd, gender, song_id, target, genre_ids, language FROM listens"


def write_listens(spark: SparkSession, tables_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Writes the listens table to ``out_path`` as parquet.

    ``mode="overwrite"`` replaces an earlier run; the result is deterministic, so rerunning after a
    stop gives the same table. By default an existing folder is an error and nothing is removed.
    """
    listens_rows(spark, tables_dir).write.mode(mode).parquet(out_path)


def dated_profile_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``dated_profile_listens``: each play once per song row, under the profile of its time.

    Cohort reports over it count a play once however often its listener's profile changed.
    """
    plays, history, songs = read_tables(spark, tables_dir, "plays", "member_history", "songs")
    hot = hot_keys_for(plays, ["msno", "song_id"])
    return publish(L.dated_listens(plays, history, songs, hot["msno"], hot["song_id"]), "dated_profile_listens")


DATED_PROFILE_LISTENS_SQL = """WITH h AS (
    SELECT * FROM member_history
    QUALIFY row_number() OVER (PARTITION BY msno, valid_from ORDER BY change_id DESC) = 1
)
SELECT p.msno, h.bd, h.gender, p.song_id, p.target, s.genre_ids, s.language, p.played_at
FROM plays p ASOF JOIN h ON p.msno = h.msno AND p.played_at >= h.valid_from
JOIN songs s ON p.song_id = s.song_id"""


def titled_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with its song title and its listener's age and gender."""
    plays, members, songs, song_info = read_tables(spark, tables_dir, "plays", "members", "songs", "song_info")
    hot = hot_keys_for(plays, ["msno", "song_id"])
    return L.titled_listens(plays, members, songs, song_info, hot_listeners=hot["msno"], hot_songs=hot["song_id"])


TITLED_LISTENS_SQL = """
SELECT i.name, m.bd, m.gender
FROM plays p JOIN song_info i ON p.song_id = i.song_id JOIN songs s ON p.song_id = s.song_id
JOIN members m ON p.msno = m.msno
"""


# ---------------------------------------------------------------- popularity


def language_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song language, most played first."""
    return sort_by_metric(L.popularity(*_base(spark, tables_dir), "language"), "plays", ["language"])


LANGUAGE_POPULARITY_SQL = f"""WITH {LISTENS_CTE}
SELECT language, count(*) AS plays FROM listens GROUP BY language
ORDER BY plays DESC, language ASC NULLS LAST"""


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per genre string (never split), most played first."""
    return sort_by_metric(L.popularity(*_base(spark, tables_dir), "genre_ids"), "plays", ["genre_ids"])


GENRE_POPULARITY_SQL = f"""WITH {LISTENS_CTE}
SELECT genre_ids, count(*) AS plays FROM listens GROUP BY genre_ids
ORDER BY plays DESC, genre_ids ASC NULLS LAST"""


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most played languages with their rank."""
    return top_k(L.popularity(*_base(spark, tables_dir), "language"), "plays", ["language"], 20)


TOP_LANGUAGES_SQL = f"""WITH {LISTENS_CTE}, c AS (SELECT language, count(*) AS plays FROM listens GROUP BY language)
SELECT language, plays, CAST(row_number() OVER (ORDER BY plays DESC, language ASC NULLS LAST) AS INT) AS rank
FROM c QUALIFY rank <= 20"""


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most played genre strings with their rank."""
    return top_k(L.popularity(*_base(spark, tables_dir), "genre_ids"), "plays", ["genre_ids"], 20)


TOP_GENRES_SQL = f"""WITH {LISTENS_CTE}, c AS (SELECT genre_ids, count(*) AS plays FROM listens GROUP BY genre_ids)
SELECT genre_ids, plays, CAST(row_number() OVER (ORDER BY plays DESC, genre_ids ASC NULLS LAST) AS INT) AS rank
FROM c QUALIFY rank <= 20"""


def plays_by_genre_and_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays for every genre string and language that occur together."""
    keys = {"genre_ids": F.col("genre_ids"), "language": F.col("language")}
    return L.listen_totals(*_base(spark, tables_dir), song_keys=keys)


PLAYS_BY_GENRE_AND_LANGUAGE_SQL = f"""WITH {LISTENS_CTE}
SELECT genre_ids, language, count(*) AS plays FROM listens GROUP BY genre_ids, language"""


def repeat_rate_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre string: plays, plays followed by a repeat listen, and their fraction."""
    return L.repeat_rate(*_base(spark, tables_dir), "genre_ids")


REPEAT_RATE_BY_GENRE_SQL = f"""WITH {LISTENS_CTE}
SELECT genre_ids, count(*) AS plays, CAST(count_if(target = 1) AS BIGINT) AS repeats,
       CAST(count_if(target = 1) AS DOUBLE) / count(*) AS repeat_rate
FROM listens GROUP BY genre_ids"""


def hourly_plays_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per genre string in each UTC clock hour of play time."""
    plays, members, songs = _base(spark, tables_dir)
    return L.listen_totals(
        plays.where(F.col("played_at").isNotNull()),
        members,
        songs,
        play_keys={"hour_start": utc_hour_start("played_at")},
        song_keys={"genre_ids": F.col("genre_ids")},
    )


HOURLY_PLAYS_BY_GENRE_SQL = f"""WITH {LISTENS_CTE}
SELECT date_trunc('hour', played_at AT TIME ZONE 'UTC') AS hour_start, genre_ids, count(*) AS plays
FROM listens WHERE played_at IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- cohort plays


def plays_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of male and of female listeners (gender by prefix); always both rows."""
    return L.cohort_plays(*_base(spark, tables_dir), gender_prefix())


PLAYS_BY_GENDER_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {GENDER_PREFIX_SQL} AS cohort, count(*) AS plays FROM listens GROUP BY 1)
SELECT c.cohort, coalesce(x.plays, 0) AS plays FROM {GENDERS_SQL} LEFT JOIN x USING (cohort) ORDER BY c.pos"""


def plays_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays in each of the three age bands; always three rows."""
    return L.cohort_plays(*_base(spark, tables_dir), age_band())


PLAYS_BY_AGE_BAND_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {AGE_BAND_SQL} AS cohort, count(*) AS plays FROM listens GROUP BY 1)
SELECT c.cohort, coalesce(x.plays, 0) AS plays FROM {BANDS_SQL} LEFT JOIN x USING (cohort) ORDER BY c.pos"""


# ---------------------------------------------------------------- cohort shares


def _share(spark: SparkSession, tables_dir: str, cohort, dim: str) -> DataFrame:
    shares = L.cohort_share(*_base(spark, tables_dir), {"cohort": cohort}, dim)
    return sort_by_metric(shares, "plays", [dim], per=["cohort"])


def _share_sql(cohort_sql: str, dim: str) -> str:
    return f"""WITH {LISTENS_CTE},
x AS (SELECT {cohort_sql} AS cohort, {dim}, count(*) AS plays FROM listens GROUP BY 1, 2)
SELECT cohort, {dim}, plays, plays / sum(plays) OVER (PARTITION BY cohort) AS share
FROM x WHERE cohort IS NOT NULL ORDER BY cohort, plays DESC, {dim} ASC NULLS LAST"""


def genre_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre string's share of the plays of male and of female listeners."""
    return _share(spark, tables_dir, gender_prefix(), "genre_ids")


GENRE_SHARE_BY_GENDER_SQL = _share_sql(GENDER_PREFIX_SQL, "genre_ids")


def language_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of the plays of male and of female listeners."""
    return _share(spark, tables_dir, gender_prefix(), "language")


LANGUAGE_SHARE_BY_GENDER_SQL = _share_sql(GENDER_PREFIX_SQL, "language")


def genre_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre string's share of the plays in each age band."""
    return _share(spark, tables_dir, age_band(), "genre_ids")


GENRE_SHARE_BY_AGE_BAND_SQL = _share_sql(AGE_BAND_SQL, "genre_ids")


def language_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of the plays in each age band."""
    return _share(spark, tables_dir, age_band(), "language")


LANGUAGE_SHARE_BY_AGE_BAND_SQL = _share_sql(AGE_BAND_SQL, "language")


def _gender_band_share(spark: SparkSession, tables_dir: str, dim: str) -> DataFrame:
    cohorts = {"gender_cohort": gender_prefix(), "age_band": age_band()}
    return L.cohort_share(*_base(spark, tables_dir), cohorts, dim)


def _gender_band_share_sql(dim: str) -> str:
    return f"""WITH {LISTENS_CTE},
x AS (SELECT {GENDER_PREFIX_SQL} AS gender_cohort, {AGE_BAND_SQL} AS age_band, {dim}, count(*) AS plays
      FROM listens GROUP BY 1, 2, 3)
SELECT gender_cohort, age_band, {dim}, plays,
       plays / sum(plays) OVER (PARTITION BY gender_cohort, age_band) AS share
FROM x WHERE gender_cohort IS NOT NULL AND age_band IS NOT NULL"""


def genre_share_by_gender_and_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre string's share of plays within every gender and age band pair."""
    return _gender_band_share(spark, tables_dir, "genre_ids")


GENRE_SHARE_BY_GENDER_AND_AGE_BAND_SQL = _gender_band_share_sql("genre_ids")


def language_share_by_gender_and_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of plays within every gender and age band pair."""
    return _gender_band_share(spark, tables_dir, "language")


LANGUAGE_SHARE_BY_GENDER_AND_AGE_BAND_SQL = _gender_band_share_sql("language")


# ---------------------------------------------------------------- ages


def mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listener age over all plays with a positive age (no upper limit)."""
    return L.mean_age(*_base(spark, tables_dir))


MEAN_AGE_SQL = f"WITH {LISTENS_CTE} SELECT avg(bd) AS mean_age FROM listens WHERE bd > 0"


def mean_age_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listener age of the plays of each language, oldest first."""
    return sort_by_metric(L.mean_age(*_base(spark, tables_dir), by="language"), "mean_age", ["language"])


MEAN_AGE_BY_LANGUAGE_SQL = f"""WITH {LISTENS_CTE}
SELECT language, avg(bd) AS mean_age FROM listens WHERE bd > 0 GROUP BY language
ORDER BY mean_age DESC, language ASC NULLS LAST"""


def mean_age_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listener age of the plays of each genre string, oldest first."""
    return sort_by_metric(L.mean_age(*_base(spark, tables_dir), by="genre_ids"), "mean_age", ["genre_ids"])


MEAN_AGE_BY_GENRE_SQL = f"""WITH {LISTENS_CTE}
SELECT genre_ids, avg(bd) AS mean_age FROM listens WHERE bd > 0 GROUP BY genre_ids
ORDER BY mean_age DESC, genre_ids ASC NULLS LAST"""


def mean_age_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listener age of male and of female plays (gender by prefix); always both rows."""
    return L.mean_age(*_base(spark, tables_dir), cohort=gender_prefix())


MEAN_AGE_BY_GENDER_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {GENDER_PREFIX_SQL} AS cohort, avg(bd) AS mean_age FROM listens WHERE bd > 0 GROUP BY 1)
SELECT c.cohort, x.mean_age FROM {GENDERS_SQL} LEFT JOIN x USING (cohort) ORDER BY c.pos"""


# ---------------------------------------------------------------- listeners and diversity


def listeners_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct male and of female listeners with plays."""
    return L.cohort_listeners(*_base(spark, tables_dir), gender_prefix())


LISTENERS_BY_GENDER_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {GENDER_PREFIX_SQL} AS cohort, count(DISTINCT msno) AS listeners FROM listens GROUP BY 1)
SELECT c.cohort, coalesce(x.listeners, 0) AS listeners FROM {GENDERS_SQL} LEFT JOIN x USING (cohort)
ORDER BY c.pos"""


def listeners_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct listeners with plays in each age band."""
    return L.cohort_listeners(*_base(spark, tables_dir), age_band())


LISTENERS_BY_AGE_BAND_SQL = f"""WITH {LISTENS_CTE},
x AS (SELECT {AGE_BAND_SQL} AS cohort, count(DISTINCT msno) AS listeners FROM listens GROUP BY 1)
SELECT c.cohort, coalesce(x.listeners, 0) AS listeners FROM {BANDS_SQL} LEFT JOIN x USING (cohort)
ORDER BY c.pos"""


def genres_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genre strings per listener whose gender is exactly 'male' or 'female'."""
    return L.genres_per_listener(*_base(spark, tables_dir), gender_exact())


GENRES_PER_LISTENER_SQL = f"""WITH {LISTENS_CTE}
SELECT gender AS cohort, msno, count(DISTINCT genre_ids) AS n_genres
FROM listens WHERE gender IN ('male', 'female') GROUP BY gender, msno"""


def diverse_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female listeners (exact gender) with more than two and more than three genres."""
    return L.diverse_listeners(*_base(spark, tables_dir), gender_exact())


DIVERSE_LISTENERS_SQL = f"""WITH {LISTENS_CTE},
g AS (SELECT gender AS cohort, msno, count(DISTINCT genre_ids) AS n FROM listens
      WHERE gender IN ('male', 'female') GROUP BY 1, 2),
x AS (SELECT cohort, count_if(n > 2) AS over_2, count_if(n > 3) AS over_3 FROM g GROUP BY 1)
SELECT c.cohort, CAST(coalesce(x.over_2, 0) AS BIGINT) AS over_2, CAST(coalesce(x.over_3, 0) AS BIGINT) AS over_3
FROM {GENDERS_SQL} LEFT JOIN x USING (cohort) ORDER BY c.pos"""


def diverse_listeners_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age band: listeners, and those with more than two and more than three genres."""
    return L.diverse_listeners(*_base(spark, tables_dir), age_band(), with_listeners=True)


DIVERSE_LISTENERS_BY_AGE_BAND_SQL = f"""WITH {LISTENS_CTE},
g AS (SELECT {AGE_BAND_SQL} AS cohort, msno, count(DISTINCT genre_ids) AS n FROM listens GROUP BY 1, 2),
x AS (SELECT cohort, count(*) AS listeners, count_if(n > 2) AS over_2, count_if(n > 3) AS over_3
      FROM g WHERE cohort IS NOT NULL GROUP BY 1)
SELECT c.cohort, coalesce(x.listeners, 0) AS listeners, CAST(coalesce(x.over_2, 0) AS BIGINT) AS over_2,
       CAST(coalesce(x.over_3, 0) AS BIGINT) AS over_3
FROM {BANDS_SQL} LEFT JOIN x USING (cohort) ORDER BY c.pos"""


def daily_active_listeners_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct male and female listeners with at least one play on each UTC day."""
    return L.daily_listeners(*_base(spark, tables_dir), gender_prefix(), utc_day("played_at"))


DAILY_ACTIVE_LISTENERS_BY_GENDER_SQL = f"""WITH {LISTENS_CTE}
SELECT CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS day, {GENDER_PREFIX_SQL} AS cohort,
       count(DISTINCT msno) AS listeners
FROM listens WHERE played_at IS NOT NULL AND {GENDER_PREFIX_SQL} IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- where plays start, who is played


def source_tab_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app tab's share of the plays of male and of female listeners (gender by prefix).

    The tab is a play attribute, so it is carried through the play pre-aggregation; a null tab is
    a group of its own and counts in the total.
    """
    plays, members, songs = _base(spark, tables_dir)
    cohort = gender_prefix()
    totals = L.listen_totals(
        plays,
        members,
        songs,
        play_keys={"source_system_tab": F.col("source_system_tab")},
        member_keys={"cohort": cohort.expr},
        member_filter=cohort.expr.isNotNull(),
    )
    shares = L.share_within(totals, ["cohort"]).select("cohort", "source_system_tab", "plays", "share")
    return sort_by_metric(shares, "plays", ["source_system_tab"], per=["cohort"])


SOURCE_TAB_SHARE_BY_GENDER_SQL = f"""WITH {LISTENS_CTE.replace("p.played_at", "p.played_at, p.source_system_tab")},
x AS (SELECT {GENDER_PREFIX_SQL} AS cohort, source_system_tab, count(*) AS plays FROM listens GROUP BY 1, 2)
SELECT cohort, source_system_tab, plays, plays / sum(plays) OVER (PARTITION BY cohort) AS share
FROM x WHERE cohort IS NOT NULL ORDER BY cohort, plays DESC, source_system_tab ASC NULLS LAST"""


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per artist name, taken whole (a shared name such as 'Various Artists' is one group)."""
    plays, members, songs = _base(spark, tables_dir)
    totals = L.listen_totals(plays, members, songs, song_keys={"artist_name": F.col("artist_name")})
    return sort_by_metric(totals, "plays", ["artist_name"])


ARTIST_POPULARITY_SQL = """SELECT s.artist_name, count(*) AS plays
FROM plays p JOIN members m ON p.msno = m.msno JOIN songs s ON p.song_id = s.song_id
GROUP BY s.artist_name ORDER BY plays DESC, s.artist_name ASC NULLS LAST"""


def artist_reach_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct male and female listeners of each artist and their plays: broad or devoted audiences."""
    plays, members, songs = _base(spark, tables_dir)
    return L.artist_reach(plays, members, songs, gender_prefix())


ARTIST_REACH_BY_GENDER_SQL = f"""SELECT s.artist_name, {GENDER_PREFIX_SQL} AS cohort,
       count(DISTINCT p.msno) AS listeners, count(*) AS plays
FROM plays p JOIN members m ON p.msno = m.msno JOIN songs s ON p.song_id = s.song_id
WHERE {GENDER_PREFIX_SQL} IS NOT NULL GROUP BY 1, 2"""


def listener_genre_affinity(spark: SparkSession, tables_dir: str, min_plays: int = 10) -> DataFrame:
    """Each genre's share of a listener's own plays, for listeners with at least ``min_plays``."""
    plays, songs = read_tables(spark, tables_dir, "plays", "songs")
    return L.genre_affinity(plays, songs, min_plays)


LISTENER_GENRE_AFFINITY_SQL = """WITH x AS (
    SELECT p.msno, s.genre_ids, count(*) AS plays FROM plays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1, 2
), y AS (SELECT *, CAST(sum(plays) OVER (PARTITION BY msno) AS BIGINT) AS listener_plays FROM x)
SELECT msno, genre_ids, plays, listener_plays, plays / listener_plays AS share FROM y WHERE listener_plays >= 10"""
