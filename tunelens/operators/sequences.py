"""Songs that several listeners play directly one after another, in sequences of any length.

A sequence can only be frequent if every stretch of it is. Once all frequent sequences up to a length
are known, only places where they overlap seamlessly can begin a longer one, and lengths up to twice as
long are counted at once. So the number of passes grows with the logarithm of the longest sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.operators.events import session_songs
from tunelens.sources.tables import stored

MIN_LISTENERS = 3


def _reach(length: int) -> Column:
    """For each place, how many places in a row, itself included, begin a frequent sequence.

    ``good`` tells for each place of ``songs`` whether a frequent sequence of ``length`` begins there.
    """
    counted = F.aggregate(
        F.reverse("good"),
        F.array().cast("array<int>"),
        lambda done, good: F.concat(
            F.array(F.when(good, F.coalesce(F.get(done, F.lit(0)), F.lit(0)) + 1).otherwise(0)), done
        ),
    )
    return F.transform(counted, lambda n: F.when(n > 0, F.least(n + length - 1, F.lit(2 * length))).otherwise(0))


def frequent_sequences(plays: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """``(songs, listeners, sessions)`` for every sequence heard by ``min_listeners`` or more.

    A session's events are ordered by time, then song. An event without a song separates its neighbours.
    """
    sessions = stored(session_songs(plays).withColumn("good", F.transform("songs", lambda s: s.isNotNull())), "sequences")
    found, length = [], 1
    while True:
        reach = sessions.select("msno", "session_start", "songs", F.posexplode(_reach(length)).alias("at", "most"))
        sizes = F.explode(F.sequence(F.lit(length + 1), F.col("most")))
        heard = reach.where(F.col("most") > length).select("msno", "session_start", "songs", "at", sizes.alias("size"))
        heard = heard.select("msno", "session_start", "at", F.slice("songs", F.col("at") + 1, F.col("size")).alias("sequence"))
        # Both counts per listener are made where the sequences are moved to here.
        counted = heard.repartition("sequence", "msno").groupBy("sequence", "msno", "session_start").agg(F.lit(1).alias("n"))
        counted = counted.groupBy("sequence", "msno").agg(F.sum("n").alias("n"))
        counted = counted.groupBy("sequence").agg(F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("sessions"))
        frequent = stored(counted.where(F.col("listeners") >= min_listeners), "sequences")
        found.append(frequent)
        length *= 2
        longest = frequent.where(F.size("sequence") == length).select("sequence")
        if longest.isEmpty():
            break
        places = heard.where(F.size("sequence") == length).join(longest, "sequence")
        places = places.groupBy("msno", "session_start").agg(F.collect_set("at").alias("places"))
        good = F.transform("songs", lambda _, i: F.array_contains("places", i))
        kept = sessions.drop("good").join(places, ["msno", "session_start"])
        sessions = stored(kept.withColumn("good", good).drop("places"), "sequences")
    return reduce(DataFrame.union, found).withColumnRenamed("sequence", "songs")
