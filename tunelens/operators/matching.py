"""Songs matched to audio summaries by title and artist, with one typing error allowed.

Two texts are one edit apart only if one of them equals the other without one of its characters, or if
both are equal once they leave out the character at the same place. So every text is entered as a whole,
under every text that leaves out one of its characters, and under these with the place. An equi-join on the
entries finds all matches, and nothing else, without comparing every text with every other. Equal
spellings are one entry however many songs have them.

A text has about two entries for each of its characters, so only texts that may be one edit from another
are entered. An edit leaves the text before or after its middle as it was: a text whose halves occur in no
different text of the other side has no such match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.text import lower_text
from tunelens.operators.skew import hot_keys, split_join
from tunelens.sources.tables import stored


#: What an entry stands for.
WHOLE, SHORTENED, REPLACED = 0, 1, 3


def _entries(spellings: DataFrame) -> DataFrame:
    """``spellings`` under each of their entries, with what the entry stands for."""

    def entry(kind: int, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(*parts).alias("x"), F.hash(*parts).alias("y"))

    def without_one(text: str, both: Callable[[Column], tuple[Column, Column]]) -> Column:
        """Two entries for every place of ``text``, leaving out the character there."""

        def at(i: Column) -> Column:
            rest = F.concat(F.substring(text, F.lit(1), i - 1), F.substr(F.col(text), i + 1))
            # The inner transform computes ``rest`` once for both entries.
            return F.transform(
                F.array(rest), lambda r: F.array(entry(SHORTENED, *both(r)), entry(REPLACED, *both(r), i, F.lit(text)))
            )[0]

        return F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(text)), at))

    t, a = F.col("t"), F.col("a")
    entries = [
        F.array(entry(WHOLE, t, a)),
        without_one("t", lambda rest: (rest, a)),
        without_one("a", lambda rest: (t, rest)),
    ]
    return spellings.select("spelling", F.inline(F.concat(*entries)))


def _halves(spellings: DataFrame, side: str) -> DataFrame:
    """Marks of what one edit can leave unchanged in ``spellings``, with the spelling's ``mark`` as ``side``.

    Of two texts one edit apart, the shorter with ``size`` characters, ``size - 1`` characters are shared at
    the front and the back together. So they share the first ``front`` characters or the last of the rest.
    """

    def unchanged(text: str, other: str) -> Column:
        length = F.char_length(text)

        def marks(size: Column) -> Column:
            front = F.floor((size - 1) / 2).cast("int")
            back = size - 1 - front
            parts = (F.left(F.col(text), front), F.right(F.col(text), back))
            return F.array(*[F.xxhash64(F.lit(f"{text}{i}"), size, part, F.col(other)) for i, part in enumerate(parts)])

        # The other text may be one character shorter.
        return F.flatten(F.transform(F.sequence(F.greatest(length - 1, F.lit(1)), length), marks))

    halves = F.explode(F.concat(unchanged("t", "a"), unchanged("a", "t")))
    return spellings.select(halves.alias("half"), F.col("mark").alias(side))


def _may_be_near(wanted: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spellings of both sides that share a half with a different spelling of the other side."""
    both = _halves(wanted, "w").unionByName(_halves(known, "k"), allowMissingColumns=True)
    ends = both.groupBy("half").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("w", "k") for f in (F.min, F.max)])
    differ = (F.col("min_w") != F.col("max_k")) | (F.col("max_w") != F.col("min_k"))
    marks = both.join(ends.where(differ).select("half"), "half", "left_semi")
    marks = stored(marks.select(F.coalesce("w", "k").alias("mark")).distinct(), "near_spellings")
    return wanted.join(marks, "mark", "left_semi"), known.join(marks, "mark", "left_semi")


def _spelled(rows: DataFrame, title: str) -> DataFrame:
    """``rows`` with title and artist in lower case as ``t`` and ``a``, and a mark of both as ``spelling``.

    The mark stands for texts of any length; it has 96 bits, so unequal texts don't share one.
    """
    named = rows.where((F.col(title) != "") & (F.col("artistname") != ""))
    named = named.withColumns({"t": lower_text(title), "a": lower_text("artistname")})
    return named.withColumn("spelling", F.concat_ws(":", F.xxhash64("t", "a"), F.hash("t", "a")))


def song_links(titles: DataFrame, genres: DataFrame, audio: DataFrame) -> DataFrame:
    """``(artistname, title, songid, edits)`` for every audio summary and song at most one edit apart.

    A song's spellings are its titles with its artists. One edit inserts, deletes or replaces a character
    in the title or the artist, after both are put in lower case. Null and empty texts match nothing.
    """
    named = titles.where("songid <> ''").distinct().join(genres.select("songid", "artistname").distinct(), "songid")
    songs = _spelled(named, "songtitle").select("songid", "spelling", "t", "a")
    summaries = _spelled(audio.select("artistname", "title").distinct(), "title")
    mark = F.xxhash64("t", "a").alias("mark")
    wanted = summaries.select("spelling", "t", "a", mark).dropDuplicates(["spelling"])
    known = songs.select("spelling", "t", "a", mark).dropDuplicates(["spelling"])
    equal = wanted.join(known.select("spelling"), "spelling")
    equal = equal.select("spelling", F.col("spelling").alias("spelling2"), F.lit(0).alias("edits"))
    wanted, known = _may_be_near(wanted, known)
    wanted, known = _entries(wanted), _entries(known).toDF("spelling2", "kind2", "x", "y")
    kinds = F.col("kind") + F.col("kind2")
    edits = F.when(kinds == WHOLE, 0).when((kinds == SHORTENED) | (kinds == 2 * REPLACED), 1)
    near = wanted.join(known, ["x", "y"]).withColumn("edits", edits).where("edits is not null")
    near = near.select("spelling", "spelling2", "edits").union(equal)
    near = near.groupBy("spelling", "spelling2").agg(F.min("edits").alias("edits"))
    near = near.toDF("wanted", "spelling", "edits")
    # Very common spellings belong to many songs; those are dealt over many tasks.
    songs = songs.select("songid", "spelling").distinct()
    linked = split_join(songs, near, "spelling", hot_keys(songs, "spelling"), ["songid"])
    least = linked.groupBy("wanted", "songid").agg(F.min("edits").alias("edits"))
    return summaries.join(least, F.col("spelling") == F.col("wanted")).select("artistname", "title", "songid", "edits")
