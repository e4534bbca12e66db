"""Plan shape: no Cartesian products or row-at-a-time Python, pruned scans, one fact scan per report."""

from __future__ import annotations

import re

import pytest

from tunelens.plans import catalog, clustering, estimates, listening, titles

REPORTS = [
    listening.listens_rows,
    listening.genre_share_by_gender,
    listening.language_share_by_age_band,
    listening.genre_share_by_gender_and_age_band,
    listening.mean_age_by_genre,
    listening.listeners_by_gender,
    listening.diverse_listeners,
    listening.hourly_plays_by_genre,
    listening.top_genres,
    estimates.approx_listeners_by_gender,
    titles.title_word_counts,
    titles.top_title_words,
    catalog.title_genre_locations,
    catalog.clean_song_records_with_title,
    clustering.audio_feature_vectors,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def static_plan(spark, df) -> str:
    """The executed plan without adaptive execution, where exchange reuse is already applied."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_cartesian_or_python_rows(spark, sf_dir, report):
    plan = executed_plan(report(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize(
    "report",
    [listening.genre_share_by_gender, listening.language_share_by_gender, listening.genre_share_by_age_band],
    ids=lambda r: r.__name__,
)
def test_share_reports_scan_plays_once_with_two_columns(spark, sf_dir, report):
    plan = static_plan(spark, report(spark, sf_dir))
    scans = re.findall(r"FileScan parquet [^\n]*plays\.parquet[^\n]*", plan)
    assert len(scans) == 1
    assert "ReadSchema: struct<msno:string,song_id:string>" in scans[0]
    assert "PushedFilters: [IsNotNull(msno), IsNotNull(song_id)]" in scans[0]


def test_plays_are_aggregated_before_the_first_shuffle(spark, sf_dir):
    plan = static_plan(spark, listening.genre_share_by_gender(spark, sf_dir))
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "plays.parquet" in line)
    above = "\n".join(lines[max(0, scan - 6) : scan])
    assert "partial_count" in above


def test_report_joins_the_dimensions_once_for_its_cube(spark, small_dir):
    from tunelens.plans.report import listening_report

    report = listening_report(spark, small_dir).where("section IN ('top_genres', 'mean_age', 'genre_share_by_gender')")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "song_id" not in plan and "msno" not in plan


def test_a_run_replaces_the_one_before(spark, small_dir, sf_dir):
    from tunelens.plans import catalog, listening

    for tables in (sf_dir, small_dir, small_dir):
        rows = listening.listens(spark, tables).count()
        assert spark.table("listens").count() == rows
        exported = catalog.title_genres_export(spark, tables).count()
        assert spark.table("title_genres_export").count() == exported
