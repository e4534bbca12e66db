"""Audiences over time and across cohorts: peaks, rolling reach, session lengths, and a cube of all levels.

Each result is built from parts that merge: net changes per minute, one sketch per day, quantile
sketches, counts per listener. So a busy artist, listener or hour is spread over many tasks, and only
small summaries are brought together.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.cohorts import age_band, gender_prefix
from tunelens.functions.numeric import utc_day
from tunelens.operators.listening import play_counts, profile_periods
from tunelens.operators.skew import split_join

HOUR = 3_600_000_000
MINUTE = 60_000_000
#: Days a listener counts after a play.
ROLLING_DAYS = 28
#: log2 of the registers in a listener sketch: a standard error of 0.8%.
SKETCH_SIZE = 14
#: Percentiles are off by one part in this many ranks at most.
RANK_ACCURACY = 10_000
CUBE_DIMENSIONS = ("genre_ids", "language", "gender", "age_band")


def peak_audience(plays: DataFrame, songs: DataFrame, hot_songs: Sequence[str] = ()) -> DataFrame:
    """``(artist_name, hour_start, peak_listeners, peak_at)`` for every hour in which an artist is heard.

    A listener hears a song from ``played_at`` for its whole length. Listening is cut at full hours,
    and overlapping plays of one artist by one listener are merged. What remains are starts and ends,
    summed up within each minute first; a minute then adds what the hour's earlier minutes left.
    """
    listens = plays.where("song_id is not null and played_at is not null").select("msno", "song_id", "played_at")
    lengths = songs.where("artist_name is not null and song_length > 0")
    lengths = lengths.select("song_id", "artist_name", "song_length").distinct()
    heard = split_join(listens.distinct(), lengths, "song_id", hot_songs, ["msno", "played_at"])
    begin = F.unix_micros("played_at")
    heard = heard.select("artist_name", "msno", begin.alias("a"), (begin + F.col("song_length").cast("long") * 1000).alias("b"))
    hours = F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR))
    heard = heard.withColumn("hour", F.explode(hours)).select(
        "artist_name",
        "msno",
        "hour",
        F.greatest("a", F.col("hour") * HOUR).alias("a"),
        F.least("b", (F.col("hour") + 1) * HOUR).alias("b"),
    )
    before = Window.partitionBy("artist_name", "hour", "msno").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = heard.withColumn("a", F.greatest("a", F.max("b").over(before))).where("a < b")
    changes = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n")))
    changes = new.select("artist_name", "hour", F.inline(changes)).groupBy("artist_name", "hour", "at").agg(F.sum("n").alias("n"))
    minute = F.floor(F.col("at") / MINUTE)
    changes = changes.where(F.col("at") < (F.col("hour") + 1) * HOUR).withColumn("minute", minute)
    within = Window.partitionBy("artist_name", "hour", "minute").orderBy("at")
    minutes = changes.withColumn("present", F.sum("n").over(within)).groupBy("artist_name", "hour", "minute")
    minutes = minutes.agg(F.sum("n").alias("n"), F.max(F.struct("present", (-F.col("at")).alias("at"))).alias("peak"))
    earlier = Window.partitionBy("artist_name", "hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    present = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.col("peak.present")
    peaks = minutes.select("artist_name", "hour", F.struct(present.alias("n"), "peak.at").alias("peak"))
    return peaks.groupBy("artist_name", "hour").agg(F.max("peak").alias("peak")).select(
        "artist_name",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        F.col("peak.n").alias("peak_listeners"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"),
    )


def daily_listener_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """``(day, genre_ids, listeners)``: a mergeable sketch of each genre's listeners on each day.

    Plays become one sketch per song and day before they meet ``songs``, so no song is a hot key.
    """
    timed = plays.where("song_id is not null and played_at is not null")
    by_song = timed.groupBy("song_id", utc_day("played_at").alias("day")).agg(
        F.hll_sketch_agg("msno", F.lit(SKETCH_SIZE)).alias("listeners")
    )
    genres = songs.select("song_id", "genre_ids").distinct()
    return by_song.join(genres, "song_id").groupBy("day", "genre_ids").agg(F.hll_union_agg("listeners").alias("listeners"))


def rolling_listeners(sketches: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """``(day, genre_ids, listeners)``: estimated listeners over the ``days`` days up to each day.

    ``sketches`` may hold several sketches of one day and genre; they are merged.
    """
    latest = sketches.agg(F.max("day")).first()[0]
    until = F.least(F.date_add("day", days - 1), F.lit(latest).cast("date"))
    counted = sketches.select(F.explode(F.sequence("day", until)).alias("day"), "genre_ids", "listeners")
    merged = counted.groupBy("day", "genre_ids").agg(F.hll_union_agg("listeners").alias("listeners"))
    return merged.withColumn("listeners", F.hll_sketch_estimate("listeners"))


def session_length_percentiles(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """``(cohort, age_band, sessions, p50, p90, p99)``: session lengths in seconds.

    Sessions of two plays or more count, under the profile that held at their start. Percentiles come
    from mergeable sketches, so no cohort's sessions are sorted in one task.
    """
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    long = sessions.where("plays >= 2").select("msno", "session_start", length.alias("seconds"))
    held = (F.col("session_start") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("session_start") < F.col("valid_to"))
    )
    dated = long.join(profile_periods(history), "msno").where(held)
    grouped = dated.select(gender_prefix().expr.alias("cohort"), age_band().expr.alias("age_band"), "seconds")
    grouped = grouped.where("cohort is not null and age_band is not null").groupBy("cohort", "age_band")
    found = grouped.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], RANK_ACCURACY).alias("p"),
    )
    return found.select("cohort", "age_band", "sessions", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def _listener_plays(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    cohorts: dict[str, Column],
    song_columns: Sequence[str],
    hot_songs: Sequence[str],
) -> DataFrame:
    """``(msno, *song_columns, *cohorts, plays)``: listens rows of each listener."""
    profiles = members.select("msno", *[c.alias(name) for name, c in cohorts.items()])
    profiles = profiles.groupBy("msno", *cohorts).agg(F.count(F.lit(1)).alias("profiles"))
    heard = split_join(play_counts(plays), songs.select("song_id", *song_columns), "song_id", hot_songs, ["msno"])
    heard = heard.groupBy("msno", *song_columns).agg(F.sum("plays").alias("plays"))
    return heard.join(profiles, "msno").withColumn("plays", F.col("plays") * F.col("profiles")).drop("profiles")


def genre_gap(plays: DataFrame, members: DataFrame, songs: DataFrame, hot_songs: Sequence[str] = ()) -> DataFrame:
    """``(genre_ids, male_share, female_share, standard_error, z)``.

    The error takes listeners as the sampled units, so a gap that a few heavy listeners cause is told from
    one that many share. The squares it needs are sums over listeners, so no listener is paired with the
    genres they never play.
    """
    base = _listener_plays(plays, members, songs, {"cohort": gender_prefix().expr}, ["genre_ids"], hot_songs)
    x = F.col("plays").cast("double")
    own = base.where("cohort is not null").withColumn("n", F.sum(x).over(Window.partitionBy("cohort", "msno")))
    totals = own.groupBy("cohort", "msno").agg(F.first("n").alias("n")).groupBy("cohort")
    totals = totals.agg(F.count(F.lit(1)).alias("m"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"))
    known = {r["cohort"]: r for r in totals.collect()}  # two rows at most
    sums, shares, variances = [], {}, []
    for cohort in ("male", "female"):
        mine, total = F.col("cohort") == cohort, known.get(cohort)
        for name, value in (("x", x), ("xx", x * x), ("xn", x * F.col("n"))):
            sums.append(F.coalesce(F.sum(F.when(mine, value)), F.lit(0.0)).alias(f"{cohort}_{name}"))
        share = F.col(f"{cohort}_x") / F.lit(total["n"]) if total else F.lit(None).cast("double")
        shares[f"{cohort}_share"] = share
        if total and total["m"] > 1:
            squares = F.col(f"{cohort}_xx") - 2 * share * F.col(f"{cohort}_xn") + share * share * total["nn"]
            variances.append(F.greatest(squares, F.lit(0.0)) * (total["m"] / (total["m"] - 1) / total["n"] ** 2))
    error = F.sqrt(variances[0] + variances[1]) if len(variances) == 2 else F.lit(None).cast("double")
    gaps = own.groupBy("genre_ids").agg(*sums).withColumns({**shares, "standard_error": error})
    z = F.when(F.col("standard_error") > 0, (F.col("female_share") - F.col("male_share")) / F.col("standard_error"))
    return gaps.select("genre_ids", *shares, "standard_error", z.alias("z"))


def _matched(key: str, rows: str) -> Column:
    """How many rows of a table a key meets, in words."""
    n = F.col(rows)
    return F.when(F.col(key).isNull(), "no key").when(n.isNull(), "none").when(n == 1, "one").otherwise("several")


def join_matches(plays: DataFrame, members: DataFrame, songs: DataFrame) -> DataFrame:
    """``(msno, song_id, plays, member_match, song_match, listens)`` for each listener and song of ``plays``.

    ``listens`` is the number of rows that these plays give when joined to both tables.
    """
    pairs = plays.groupBy("msno", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    m = members.groupBy("msno").agg(F.count(F.lit(1)).alias("profiles"))
    s = songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("entries"))
    listens = F.coalesce(F.col("plays") * F.col("profiles") * F.col("entries"), F.lit(0))
    return pairs.join(m, "msno", "left").join(s, "song_id", "left").select(
        "msno",
        "song_id",
        "plays",
        _matched("msno", "profiles").alias("member_match"),
        _matched("song_id", "entries").alias("song_match"),
        listens.alias("listens"),
    )


def _level() -> Column:
    """Names of the dimensions kept apart in a row of the cube."""
    return F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS])


def audience_cube(
    plays: DataFrame, members: DataFrame, songs: DataFrame, hot_songs: Sequence[str] = ()
) -> DataFrame:
    """``(level, genre_ids, language, gender, age_band, plays, listeners)`` at every level.

    The plays are joined once and counted per listener and combination of values. Each level then
    counts every listener once, whatever combinations they appear in.
    """
    cohorts = {"gender": gender_prefix().expr, "age_band": age_band().expr}
    base = _listener_plays(plays, members, songs, cohorts, ["genre_ids", "language"], hot_songs)
    levels = [list(kept) for n in range(len(CUBE_DIMENSIONS) + 1) for kept in combinations(CUBE_DIMENSIONS, n)]
    columns = [*CUBE_DIMENSIONS, "msno"]
    sets = [[F.col(c) for c in (*kept, "msno")] for kept in levels]
    listeners = base.groupingSets(sets, *columns).agg(_level().alias("level"), F.sum("plays").alias("plays"))
    return listeners.groupBy("level", *CUBE_DIMENSIONS).agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )
