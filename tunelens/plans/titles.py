"""Title word reports: word frequencies in the plain titles of played songs, per gender or age band.

A plain title holds only ASCII letters, digits, white space, '_', '.', '?', '(', ')' and '-'.
Its ends are stripped of U+0000 to U+0020, line breaks become spaces, and it is split at every
single space; every piece, the empty one included, is a word occurrence, case kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.functions.cohorts import age_band, gender_exact
from tunelens.operators import titles as T
from tunelens.plans.listening import AGE_BAND_SQL
from tunelens.sources.tables import read_tables


def _inputs(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir, "plays", "members", "songs", "song_info")


def title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences in plain titles played by listeners whose gender is exactly 'male' or 'female'."""
    return T.title_word_counts(*_inputs(spark, tables_dir), gender_exact())


def top_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent title words per gender, ties by word in code-point order."""
    return T.top_title_words(title_word_counts(spark, tables_dir), 100)


def title_word_counts_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences in plain titles per listener age band, gender ignored."""
    return T.title_word_counts(*_inputs(spark, tables_dir), age_band())


def approx_top_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top hundred title words per gender from bounded-memory summaries.

    Estimates are below the exact counts by at most 0.0005 of the cohort's occurrences.
    """
    weights = T.plain_title_weights(*_inputs(spark, tables_dir), gender_exact())
    return T.approx_top_title_words(T.word_weights(weights), 100, relative_error=0.0005)


def _words_sql(cohort_sql: str) -> str:
    plain = r"regexp_full_match(name, '[A-Za-z0-9 \t\n\x0B\f\r_.?()-]+')"
    stripped = r"regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"""WITH t AS (
    SELECT i.name, m.bd, m.gender
    FROM plays p JOIN song_info i ON p.song_id = i.song_id JOIN songs s ON p.song_id = s.song_id
    JOIN members m ON p.msno = m.msno
), w AS (
    SELECT {cohort_sql} AS cohort,
           unnest(string_split(translate({stripped}, chr(10) || chr(13), '  '), ' ')) AS word
    FROM t WHERE {plain}
)
SELECT cohort, word, count(*) AS occurrences FROM w WHERE cohort IS NOT NULL GROUP BY 1, 2"""


TITLE_WORD_COUNTS_SQL = _words_sql("CASE WHEN gender IN ('male', 'female') THEN gender END")

TITLE_WORD_COUNTS_BY_AGE_BAND_SQL = _words_sql(AGE_BAND_SQL)

TOP_TITLE_WORDS_SQL = f"""WITH c AS ({TITLE_WORD_COUNTS_SQL})
SELECT cohort, word, occurrences,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY occurrences DESC, word ASC) AS INT) AS rank
FROM c QUALIFY rank <= 100"""
