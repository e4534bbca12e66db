"""Title word reports and play-event deduplication against their SQL statements."""

from __future__ import annotations

from collections import Counter

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.plans import events as E
from tunelens.plans import titles as T

CASES = [
    (T.title_word_counts, T.TITLE_WORD_COUNTS_SQL),
    (T.title_word_counts_by_age_band, T.TITLE_WORD_COUNTS_BY_AGE_BAND_SQL),
    (T.top_title_words, T.TOP_TITLE_WORDS_SQL),
    (E.distinct_play_events, E.DISTINCT_PLAY_EVENTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, tables, report, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(report(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_approx_top_words_within_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = duck_rows(duck_for(tables_dir), T.TITLE_WORD_COUNTS_SQL)
    approx = spark_rows(T.approx_top_title_words(spark, tables_dir))
    by_cohort: dict[str, Counter] = {}
    for cohort, word, n in exact:
        by_cohort.setdefault(cohort, Counter())[word] = n
    for cohort, counts in by_cohort.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c100 = ranked[99] if len(ranked) >= 100 else 0
        got = {w: n for c, w, n, _ in approx if c == cohort}
        assert len(got) <= 100
        for w, n in got.items():
            assert counts[w] > 0 and abs(counts[w] - n) <= 0.001 * total
        for w, n in counts.items():
            if n > c100 + 0.002 * total:
                assert w in got
