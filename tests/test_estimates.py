"""Sketch and sample estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from support import duck_for, duck_rows, spark_rows

from tunelens.plans import estimates as X
from tunelens.plans import listening as P


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_approx_listeners_by_gender(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = dict(duck_rows(duck_for(tables_dir), P.LISTENERS_BY_GENDER_SQL))
    got = dict(spark_rows(X.approx_listeners_by_gender(spark, tables_dir)))
    assert set(got) == {"male", "female"}
    for cohort, n in exact.items():
        assert (got[cohort] == 0) if n == 0 else abs(got[cohort] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_approx_distinct_songs_by_language(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = f"""WITH {P.LISTENS_CTE} SELECT language, count(DISTINCT song_id) FROM listens GROUP BY language"""
    exact = dict(duck_rows(duck_for(tables_dir), sql))
    got = dict(spark_rows(X.approx_distinct_songs_by_language(spark, tables_dir)))
    assert set(got) == set(exact)
    for lang, n in exact.items():
        assert got[lang] >= 1 and abs(got[lang] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_sampled_genre_share_by_gender(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck_for(tables_dir)
    exact = {(c, g): (n, s) for c, g, n, s in duck_rows(con, P.GENRE_SHARE_BY_GENDER_SQL)}
    totals = dict(duck_rows(con, P.PLAYS_BY_GENDER_SQL))
    got = spark_rows(X.sampled_genre_share_by_gender(spark, tables_dir))
    sums: dict[str, float] = {}
    for cohort, genre, sampled, share in got:
        assert (cohort, genre) in exact
        p = exact[(cohort, genre)][1]
        bound = 5 * math.sqrt(p * (1 - p) / (0.1 * totals[cohort])) + 0.0001
        assert abs(share - p) <= bound
        sums[cohort] = sums.get(cohort, 0.0) + share
    for s in sums.values():
        assert abs(s - 1.0) < 1e-4  # shares were rounded to six places
