"""Listening analysis: plays joined to listeners and songs, and the cohort aggregates over them.

The unit is the play. Every listens row counts, so a listener weighs as many times as they have
rows, and a key repeated in ``members`` or ``songs`` multiplies the plays that match it (inner
equi-joins with bag semantics; null and unmatched keys drop out).

Aggregates never materialise the row-level join. ``listen_totals`` collapses the plays before each
join instead:

1. plays are counted per ``(msno, song_id)``; map-side partial aggregation absorbs a song or a
   listener that holds a large share of all plays before anything is shuffled;
2. the counts join ``members`` and collapse to ``(song_id, cohort)``, so ``msno`` is gone before
   the song join and a hot song is one row per cohort;
3. the result joins ``songs`` and collapses to the requested groups.

Each count is a sum of integer weights, so the totals equal those over the row-level join exactly.
Distinct-listener aggregates use ``listener_keys`` in the same spirit, with distinct sets instead of
counts. No dimension is broadcast by hint: both grow with the data, and adaptive execution
broadcasts them at run time only when their measured size is under the session threshold, and
splits skewed join partitions otherwise. The only broadcast hints are on tables with at most one
row per cohort label (cohort totals and label lists).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import md5

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.cohorts import Cohort, age_band, gender_prefix, known_age
from tunelens.functions.numeric import ratio
from tunelens.operators.skew import split_join

LISTENS_COLUMNS = ("msno", "bd", "gender", "song_id", "target", "genre_ids", "language")
MEASURES = ("plays", "repeats", "age_sum", "age_rows")

Keys = Mapping[str, Column] | None


#: Column that tells the plays of one hot listener or song apart.
SPREAD = "_spread"


def _spread(plays: DataFrame, *hot: Sequence[str]) -> list[Column]:
    """The ``SPREAD`` column, computed at the scan, if any key is hot."""
    times = [c for c in ("played_at", "logged_at") if c in plays.columns]
    return [F.xxhash64("msno", "song_id", *times).alias(SPREAD)] if any(hot) else []


def _short(name: str) -> Column:
    """The id column ``name`` as a digest of 16 bytes, for joins and counts that do not return the id."""
    return F.unhex(F.md5(name)).alias(name)


def listens(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    play_columns: Sequence[str] = (),
    hot_listeners: Sequence[str] = (),
    hot_songs: Sequence[str] = (),
) -> DataFrame:
    """One row per (play, matching member row, matching song row).

    Columns: msno; bd and gender from members; song_id once; target from plays; genre_ids and
    language from songs; then any extra ``play_columns`` (such as played_at). Listeners and songs
    named in ``hot_listeners`` / ``hot_songs`` (see ``skew.hot_keys``) are spread over many tasks.
    """
    p = plays.select("msno", "song_id", "target", *play_columns, *_spread(plays, hot_listeners, hot_songs))
    m = members.select("msno", "bd", "gender")
    s = songs.select("song_id", "genre_ids", "language")
    with_members = split_join(p, m, "msno", hot_listeners, [SPREAD])
    return split_join(with_members, s, "song_id", hot_songs, [SPREAD]).select(*LISTENS_COLUMNS, *play_columns)


def profile_periods(history: DataFrame) -> DataFrame:
    """``(msno, valid_from, valid_to, bd, gender)``: when each profile of a listener held.

    Of several changes from the same moment the one with the largest ``change_id`` holds. The newest
    profile has a null ``valid_to``.
    """
    last = F.max(F.struct("change_id", "bd", "gender")).alias("last")
    changes = history.where("valid_from is not null").groupBy("msno", "valid_from").agg(last)
    following = F.lead("valid_from").over(Window.partitionBy("msno").orderBy("valid_from"))
    return changes.select("msno", "valid_from", following.alias("valid_to"), "last.bd", "last.gender")


def dated_listens(
    plays: DataFrame,
    history: DataFrame,
    songs: DataFrame,
    hot_listeners: Sequence[str] = (),
    hot_songs: Sequence[str] = (),
) -> DataFrame:
    """``listens`` with ``played_at``, each play under the one profile that held when it was played.

    Plays before a listener's first profile, and plays without a time, drop out.
    """
    p = plays.select("msno", "song_id", "target", "played_at", *_spread(plays, hot_listeners, hot_songs))
    held = (F.col("played_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("played_at") < F.col("valid_to"))
    )
    dated = split_join(p, profile_periods(history), "msno", hot_listeners, [SPREAD]).where(held)
    s = songs.select("song_id", "genre_ids", "language")
    return split_join(dated, s, "song_id", hot_songs, [SPREAD]).select(*LISTENS_COLUMNS, "played_at")


def titled_listens(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    song_info: DataFrame,
    hot_listeners: Sequence[str] = (),
    hot_songs: Sequence[str] = (),
) -> DataFrame:
    """``(name, bd, gender)`` per (play, song_info row, songs row, members row) combination.

    ``songs`` adds no column but still filters and multiplies: a play of a song that has a title
    but no songs row drops out, and a song listed twice doubles its plays. Titles meet ``songs`` before
    the plays, so each play is moved once for its listener and once for its song, under short ids.
    """
    hot_listeners, hot_songs = ([md5(i.encode()).digest() for i in hot] for hot in (hot_listeners, hot_songs))
    p = plays.select(_short("msno"), _short("song_id"), *_spread(plays, hot_listeners, hot_songs))
    heard = split_join(p, members.select(_short("msno"), "bd", "gender"), "msno", hot_listeners, [SPREAD])
    titles = song_info.select("song_id", "name").join(songs.select("song_id"), "song_id")
    titles = titles.select(_short("song_id"), "name")
    return split_join(heard, titles, "song_id", hot_songs, [SPREAD]).select("name", "bd", "gender")


def _aliased(keys: Keys) -> list[Column]:
    return [c.alias(name) for name, c in (keys or {}).items()]


def _names(keys: Keys) -> list[str]:
    return list((keys or {}).keys())


def play_counts(plays: DataFrame, play_keys: Keys = None) -> DataFrame:
    """Plays collapsed to ``(msno, song_id, *play_keys)`` with ``plays`` and ``repeats`` (target = 1)."""
    return (
        plays.where(F.col("msno").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("msno", "song_id", *_aliased(play_keys))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("target") == 1).alias("repeats"))
    )


def listen_totals(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    *,
    play_keys: Keys = None,
    member_keys: Keys = None,
    song_keys: Keys = None,
    member_filter: Column | None = None,
    measures: Sequence[str] = ("plays",),
) -> DataFrame:
    """Totals over listens rows, grouped by play, member and song keys.

    ``play_keys``, ``member_keys`` and ``song_keys`` are named expressions over plays, members and
    songs. ``member_filter`` keeps only matching member rows (for example, rows in a cohort).
    Measures: ``plays`` = listens rows; ``repeats`` = rows with target 1; ``age_sum`` and
    ``age_rows`` = sum of bd and number of rows over rows with bd > 0 (no upper limit).
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    counts = play_counts(plays, play_keys)
    m = members.where(member_filter) if member_filter is not None else members
    m = m.select("msno", "bd", *_aliased(member_keys))
    step = {
        "plays": F.sum("plays"),
        "repeats": F.sum("repeats"),
        "age_sum": F.sum(F.when(known_age("bd"), F.col("bd") * F.col("plays"))),
        "age_rows": F.sum(F.when(known_age("bd"), F.col("plays"))),
    }
    by_song = (
        counts.join(m, "msno")
        .groupBy("song_id", *_names(play_keys), *_names(member_keys))
        .agg(*[step[name].alias(name) for name in measures])
    )
    s = songs.select("song_id", *_aliased(song_keys))
    return (
        by_song.join(s, "song_id")
        .groupBy(*_names(play_keys), *_names(member_keys), *_names(song_keys))
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def listener_keys(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    *,
    play_keys: Keys = None,
    member_keys: Keys = None,
    song_keys: Keys = None,
    member_filter: Column | None = None,
) -> DataFrame:
    """Distinct ``(msno, *play_keys, *song_keys, *member_keys)`` over listens rows.

    Plays of listeners whom ``member_filter`` leaves out go first; songs then either attach their keys
    or, when none are asked for, only filter through a semi-join. Rows become distinct once the song is
    gone: with it they hardly repeat, and would only be moved once more.
    """
    m = members.where(member_filter) if member_filter is not None else members
    m = m.select("msno", *_aliased(member_keys)).distinct()
    heard = plays.where(F.col("msno").isNotNull() & F.col("song_id").isNotNull())
    heard = heard.select("msno", _short("song_id"), *_aliased(play_keys)).join(m, "msno")
    if song_keys:
        heard = heard.join(songs.select(_short("song_id"), *_aliased(song_keys)).distinct(), "song_id")
    else:
        heard = heard.join(songs.select(_short("song_id")), "song_id", "left_semi")
    return heard.select("msno", *_names(play_keys), *_names(song_keys), *_names(member_keys)).distinct()


def cohort_keys(cohort: Cohort, name: str = "cohort") -> tuple[dict[str, Column], Column]:
    """Member keys and member filter that put each member row in its cohort, dropping the rest."""
    return {name: cohort.expr}, cohort.expr.isNotNull()


def complete_labels(
    counts: DataFrame, cohort: Cohort, value_cols: Sequence[str], name: str = "cohort"
) -> DataFrame:
    """One row per cohort label, in label order, with 0 for a label that has no row in ``counts``.

    ``counts`` has at most one row per label, so the join is between two tables of a few rows.
    """
    spark = counts.sparkSession
    labels = spark.createDataFrame([(label, i) for i, label in enumerate(cohort.labels)], f"{name} string, _pos int")
    joined = labels.join(F.broadcast(counts), name, "left")
    return joined.orderBy("_pos").select(
        name, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols]
    )


# ---------------------------------------------------------------- play counts


def popularity(plays: DataFrame, members: DataFrame, songs: DataFrame, dim: str) -> DataFrame:
    """``(dim, plays)``: listens rows per value of a song column, null a group of its own."""
    return listen_totals(plays, members, songs, song_keys={dim: F.col(dim)})


def cohort_plays(plays: DataFrame, members: DataFrame, songs: DataFrame, cohort: Cohort) -> DataFrame:
    """``(cohort, plays)``: listens rows per cohort label, 0 for an empty cohort."""
    keys, keep = cohort_keys(cohort)
    totals = listen_totals(plays, members, songs, member_keys=keys, member_filter=keep)
    return complete_labels(totals, cohort, ["plays"])


def share_within(totals: DataFrame, per: Sequence[str], count: str = "plays") -> DataFrame:
    """Adds ``share`` = count / total count of the rows with the same ``per`` values.

    ``per`` are cohort columns, so there are at most as many totals as cohort label combinations;
    that small table is broadcast back onto the rows. Unlike a window over ``per``, this never
    gathers all the rows of one cohort into a single task.
    """
    sums = totals.groupBy(*per).agg(F.sum(count).alias("_total"))
    cond = [totals[c].eqNullSafe(sums[c]) for c in per]
    joined = totals.join(F.broadcast(sums), cond).select(totals["*"], sums["_total"])
    return joined.withColumn("share", ratio(F.col(count), F.col("_total"))).drop("_total")


def cohort_share(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    cohorts: Mapping[str, Cohort],
    dim: str,
) -> DataFrame:
    """``(*cohorts, dim, plays, share)``: each value's share of the plays of its cohort.

    ``cohorts`` names one or more cohort columns (gender, age band, or both); rows outside any of
    them are left out. Null ``dim`` is a group and counts in the total, so shares sum to 1. The
    share's denominator is the cohort's total, computed from the already-aggregated rows.
    """
    keep = None
    for c in cohorts.values():
        keep = c.expr.isNotNull() if keep is None else keep & c.expr.isNotNull()
    totals = listen_totals(
        plays,
        members,
        songs,
        member_keys={name: c.expr for name, c in cohorts.items()},
        member_filter=keep,
        song_keys={dim: F.col(dim)},
    )
    return share_within(totals, list(cohorts)).select(*cohorts, dim, "plays", "share")


def mean_age(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    by: str | None = None,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Mean bd over listens rows with bd > 0 (no upper limit), weighted by plays.

    ``by`` groups by a song column; groups whose rows all lack a positive age are left out.
    ``cohort`` groups by a member cohort and reports every label, null when it has no age.
    Without either, one row over all plays (null if none).
    """
    measures = ("age_sum", "age_rows")
    mean = (F.col("age_sum").cast("double") / F.col("age_rows")).alias("mean_age")
    if cohort is not None:
        keys, keep = cohort_keys(cohort)
        totals = listen_totals(plays, members, songs, member_keys=keys, member_filter=keep, measures=measures)
        spark = plays.sparkSession
        labels = spark.createDataFrame([(lab, i) for i, lab in enumerate(cohort.labels)], "cohort string, _pos int")
        return (
            labels.join(F.broadcast(totals.select("cohort", mean)), "cohort", "left")
            .orderBy("_pos")
            .select("cohort", "mean_age")
        )
    song_keys = {by: F.col(by)} if by else None
    totals = listen_totals(plays, members, songs, song_keys=song_keys, measures=measures)
    if by:
        return totals.where(F.col("age_rows") > 0).select(by, mean)
    return totals.agg((F.sum("age_sum").cast("double") / F.sum("age_rows")).alias("mean_age"))


def repeat_rate(plays: DataFrame, members: DataFrame, songs: DataFrame, dim: str) -> DataFrame:
    """``(dim, plays, repeats, repeat_rate)``: rows with target = 1 and their fraction of the rows."""
    totals = listen_totals(plays, members, songs, song_keys={dim: F.col(dim)}, measures=("plays", "repeats"))
    return totals.select(dim, "plays", "repeats", ratio("repeats", "plays").alias("repeat_rate"))


# ---------------------------------------------------------------- listeners


def cohort_listeners(plays: DataFrame, members: DataFrame, songs: DataFrame, cohort: Cohort) -> DataFrame:
    """``(cohort, listeners)``: exact distinct msno per cohort label, 0 for an empty cohort.

    A listener whose repeated member rows fall in two cohorts counts in both.
    """
    keys, keep = cohort_keys(cohort)
    plays, members = (df.withColumn("msno", _short("msno")) for df in (plays, members))
    found = listener_keys(plays, members, songs, member_keys=keys, member_filter=keep)
    counts = found.groupBy("cohort").agg(F.count(F.lit(1)).alias("listeners"))
    return complete_labels(counts, cohort, ["listeners"])


def genres_per_listener(plays: DataFrame, members: DataFrame, songs: DataFrame, cohort: Cohort) -> DataFrame:
    """``(cohort, msno, n_genres)``: distinct non-null genre strings per listener of each cohort.

    A listener who only played songs without a genre has 0.
    """
    keys, keep = cohort_keys(cohort)
    found = listener_keys(
        plays, members, songs, member_keys=keys, member_filter=keep, song_keys={"genre_ids": F.col("genre_ids")}
    )
    return found.groupBy("cohort", "msno").agg(F.count("genre_ids").alias("n_genres"))


def diverse_listeners(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    cohort: Cohort,
    thresholds: Sequence[int] = (2, 3),
    with_listeners: bool = False,
) -> DataFrame:
    """``(cohort, [listeners,] over_2, over_3)``: listeners with more than each threshold of genres.

    Every cohort label is reported, with zeros when it has no listener.
    """
    per_listener = genres_per_listener(plays, members, songs, cohort)
    aggs = [F.count(F.lit(1)).alias("listeners")] if with_listeners else []
    aggs += [F.count_if(F.col("n_genres") > t).alias(f"over_{t}") for t in thresholds]
    counts = per_listener.groupBy("cohort").agg(*aggs)
    cols = (["listeners"] if with_listeners else []) + [f"over_{t}" for t in thresholds]
    return complete_labels(counts, cohort, cols)


def daily_listeners(plays: DataFrame, members: DataFrame, songs: DataFrame, cohort: Cohort, day: Column) -> DataFrame:
    """``(day, cohort, listeners)``: distinct listeners per day and cohort, for days with rows."""
    keys, keep = cohort_keys(cohort)
    plays, members = (df.withColumn("msno", _short("msno")) for df in (plays, members))
    found = listener_keys(
        plays.where(F.col("played_at").isNotNull()),
        members,
        songs,
        play_keys={"day": day},
        member_keys=keys,
        member_filter=keep,
    )
    return found.groupBy("day", "cohort").agg(F.count(F.lit(1)).alias("listeners"))


# ---------------------------------------------------------------- one aggregate for many reports


def listening_cube(plays: DataFrame, members: DataFrame, songs: DataFrame) -> DataFrame:
    """Listens totals per gender cohort (prefix), age band, genre string and language.

    Columns ``gender_cohort``, ``age_band``, ``genre_ids``, ``language`` (each null where the row
    is in no cohort or has no value) and the measures ``plays``, ``age_sum``, ``age_rows``. Every
    play count, share and mean age by those columns is a small aggregation of this table, so a
    report that needs many of them joins the plays to the dimensions only once. Its size is
    bounded by the number of genre and language combinations times twelve, not by the plays.
    """
    gender, band = gender_prefix(), age_band()
    return listen_totals(
        plays,
        members,
        songs,
        member_keys={"gender_cohort": gender.expr, "age_band": band.expr},
        song_keys={"genre_ids": F.col("genre_ids"), "language": F.col("language")},
        measures=("plays", "age_sum", "age_rows"),
    )


def cube_totals(cube: DataFrame, by: Sequence[str], measures: Sequence[str] = ("plays",)) -> DataFrame:
    """Sums of ``measures`` of a listening cube per ``by`` columns (nulls are groups)."""
    return cube.groupBy(*by).agg(*[F.sum(m).alias(m) for m in measures])


def cube_cohort_plays(cube: DataFrame, column: str, cohort: Cohort) -> DataFrame:
    """``(cohort, plays)`` for every label of ``cohort`` from the cube column holding it."""
    totals = cube_totals(cube.where(F.col(column).isNotNull()), [column]).withColumnRenamed(column, "cohort")
    return complete_labels(totals, cohort, ["plays"])


def cube_share(cube: DataFrame, column: str, dim: str) -> DataFrame:
    """``(cohort, dim, plays, share)`` from the cube: each value's share of its cohort's plays."""
    totals = cube_totals(cube.where(F.col(column).isNotNull()), [column, dim]).withColumnRenamed(column, "cohort")
    return share_within(totals, ["cohort"]).select("cohort", dim, "plays", "share")


def cube_mean_age(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean age (bd > 0, weighted by plays) per ``by`` columns; groups without an age are left out."""
    totals = cube_totals(cube, by, ("age_sum", "age_rows"))
    if by:
        totals = totals.where(F.col("age_rows") > 0)
    return totals.select(*by, (F.col("age_sum").cast("double") / F.col("age_rows")).alias("mean_age"))


def artist_reach(plays: DataFrame, members: DataFrame, songs: DataFrame, cohort: Cohort) -> DataFrame:
    """``(artist_name, cohort, listeners, plays)`` for every artist and cohort that occur together."""
    profiles = members.select("msno", cohort.expr.alias("cohort")).where("cohort is not null")
    profiles = profiles.groupBy("msno", "cohort").agg(F.count(F.lit(1)).alias("profiles"))
    heard = play_counts(plays).join(profiles, "msno").join(songs.select("song_id", "artist_name"), "song_id")
    per_listener = heard.groupBy("artist_name", "cohort", "msno").agg(F.sum(F.col("plays") * F.col("profiles")).alias("plays"))
    return per_listener.groupBy("artist_name", "cohort").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays")
    )


def genre_affinity(plays: DataFrame, songs: DataFrame, min_plays: int) -> DataFrame:
    """``(msno, genre_ids, plays, listener_plays, share)``; listeners with fewer plays are left out.

    The window holds one row per genre of a listener, however many plays they have.
    """
    counts = plays.groupBy("msno", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    heard = counts.join(songs.select("song_id", "genre_ids"), "song_id")
    totals = heard.groupBy("msno", "genre_ids").agg(F.sum("plays").alias("plays"))
    totals = totals.withColumn("listener_plays", F.sum("plays").over(Window.partitionBy("msno")))
    return totals.where(F.col("listener_plays") >= min_plays).withColumn("share", ratio("plays", "listener_plays"))
