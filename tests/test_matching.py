"""Links with one edit, and frequent sequences, against versions that compare everything."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from support import assert_same_rows, spark_rows

from tunelens.operators import matching
from tunelens.operators.events import session_songs
from tunelens.operators.matching import song_links
from tunelens.operators.sequences import frequent_sequences
from tunelens.plans import catalog


def edits(a: str, b: str) -> int:
    """0 or 1 edits, or 2 for more."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else 2
    return 1 if a in shorter else 2


def plain_links(titles, genres, audio):
    artists = {}
    for songid, artist in set(genres):
        artists.setdefault(songid, set()).add(artist)
    spellings = {(s, t.lower(), a.lower()) for s, t in set(titles) if s and t for a in artists.get(s, ()) if a}
    found = {}
    for artist, title in set(audio):
        if artist and title:
            for songid, t, a in spellings:
                n = edits(title.lower(), t) + edits(artist.lower(), a)
                if n <= 1:
                    key = (artist, title, songid)
                    found[key] = min(n, found.get(key, n))
    return [(*k, n) for k, n in found.items()]


def frames(spark, titles, genres, audio):
    return (
        spark.createDataFrame(titles, "songid string, songtitle string"),
        spark.createDataFrame(genres, "songid string, artistname string"),
        spark.createDataFrame(audio, "artistname string, title string"),
    )


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    names = ["Home", "home", "Hom", "ome", "Hoome", "Hime", "Homes", "aab", "aa", "a", "É", "é\U0001f600", "é", "x\ny", "", None]
    ids = ["s1", "s2", "s3", "s4", "", None]
    titles = [(rng.choice(ids), rng.choice(names)) for _ in range(60)]
    genres = [(rng.choice(ids), rng.choice(names)) for _ in range(40)]
    audio = [(rng.choice(names), rng.choice(names)) for _ in range(80)]
    assert_same_rows(spark_rows(song_links(*frames(spark, titles, genres, audio))), plain_links(titles, genres, audio))


def test_only_texts_that_may_be_near_another_get_an_entry_for_every_character(spark, monkeypatch):
    entered, entries = [], matching._entries
    monkeypatch.setattr(matching, "_entries", lambda texts: entered.extend(r.t for r in texts.collect()) or entries(texts))
    same = [f"{i} song {i * i}" for i in range(100, 130)]
    titles = [(t, t) for t in [*same, "morning", "evening"]]
    audio = [("a", t) for t in [*same, "mornin", "midday"]]
    links = song_links(*frames(spark, titles, [(t, "a") for t, _ in titles], audio))
    assert_same_rows(spark_rows(links), [("a", t, t, 0) for t in same] + [("a", "mornin", "morning", 1)])
    assert sorted(entered) == ["mornin", "morning"]


def test_links_of_the_catalog(spark, odd_dir):
    titles, genres, audio = (read(spark, odd_dir) for read in (catalog.title_table, catalog.genre_table, catalog.audio_table))
    rows = [
        [tuple(r) for r in df.collect()]
        for df in (titles, genres.select("songid", "artistname"), audio.select("artistname", "title"))
    ]
    expected = plain_links(*rows)
    assert expected
    assert_same_rows(spark_rows(catalog.audio_song_links(spark, odd_dir)), expected)


def test_long_sequences_are_found_in_few_passes(spark):
    start = datetime(2026, 1, 5)
    heard = {
        "u": list("abcdefghijk") + [None] + list("ab"),
        "v": list("xabcdefghijk"),
        "w": list("abcdefghiabc"),
        "x": ["r"] * 20,
        "y": ["r"] * 12,
        "z": ["r"] * 9,
    }
    rows = [(m, s, "t", "n", "y", 0, start + timedelta(minutes=i), start) for m, songs in heard.items() for i, s in enumerate(songs)]
    schema = "msno string, song_id string, source_system_tab string, source_screen_name string, source_type string, target int, played_at timestamp, logged_at timestamp"
    expected = Counter()
    for songs in heard.values():
        parts = {tuple(songs[i:j]) for i in range(len(songs)) for j in range(i + 2, len(songs) + 1)}
        expected.update(p for p in parts if None not in p)
    found = {tuple(r["songs"]): (r["listeners"], r["sessions"]) for r in frequent_sequences(spark.createDataFrame(rows, schema)).collect()}
    assert found == {p: (n, n) for p, n in expected.items() if n >= 3}
    assert max(map(len, found)) == 9


def test_songs_of_sessions_are_put_in_order_without_a_join(spark):
    # Made-up plays: minutes from midnight.
    heard = [("a", "x", -10), ("a", "y", 5), ("a", "w", 5), ("a", None, 5), ("b", "x", 600), ("b", "y", 700), ("b", "z", 720)]
    at = datetime(2026, 1, 6)
    rows = [(m, s, None, None, None, 0, at + timedelta(minutes=n)) for m, s, n in heard]
    columns = "msno string, song_id string, source_system_tab string, source_screen_name string, source_type string"
    sessions = session_songs(spark.createDataFrame(rows * 2, f"{columns}, target int, played_at timestamp"))
    assert sorted((r.msno, r.songs) for r in sessions.collect()) == [("a", ["x", "w", "y", None]), ("b", ["y", "z"])]
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
