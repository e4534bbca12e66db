"""Declared schemas of the input tables.

Tables are always read under these schemas: no type inference, and a file whose column types
disagree fails at read time instead of silently changing a result.
"""

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLAYS = _struct(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("source_system_tab", StringType()),
    ("source_screen_name", StringType()),
    ("source_type", StringType()),
    ("target", IntegerType()),
    ("played_at", TimestampType()),
    ("logged_at", TimestampType()),
)

MEMBERS = _struct(
    ("msno", StringType()),
    ("city", IntegerType()),
    ("bd", IntegerType()),
    ("gender", StringType()),
    ("registered_via", IntegerType()),
    ("registration_init_time", IntegerType()),
    ("expiration_date", IntegerType()),
)

MEMBER_HISTORY = _struct(
    ("change_id", LongType()),
    ("msno", StringType()),
    ("valid_from", TimestampType()),
    ("bd", IntegerType()),
    ("gender", StringType()),
)

SONGS = _struct(
    ("song_id", StringType()),
    ("song_length", IntegerType()),
    ("genre_ids", StringType()),
    ("artist_name", StringType()),
    ("composer", StringType()),
    ("lyricist", StringType()),
    ("language", DoubleType()),
)

SONG_INFO = _struct(("song_id", StringType()), ("name", StringType()), ("isrc", StringType()))

LINES = _struct(("value", StringType()))

AUDIO_FEATURES = _struct(
    ("track_id", StringType()),
    ("Hotttness", DoubleType()),
    ("Duration", DoubleType()),
    ("KeySignature", DoubleType()),
    ("KeySignatureConfidence", DoubleType()),
    ("Tempo", DoubleType()),
    ("TimeSignature", DoubleType()),
    ("TimeSignatureConfidence", DoubleType()),
)

# Headerless comma-delimited catalog tables, declared as the catalog defines them.
SONG_TITLES = _struct(("songid", StringType()), ("songtitle", StringType()))

SONG_GENRES = _struct(("songid", StringType()), ("songgenre", IntegerType()), ("artistname", StringType()))

TITLE_GENRES = _struct(("songtitle", StringType()), ("songgenre", IntegerType()), ("artistname", StringType()))

SONG_AUDIO = _struct(
    ("artistname", StringType()),
    ("latitude", FloatType()),
    ("location", StringType()),
    ("longitude", FloatType()),
    ("duration", FloatType()),
    ("keysignature", FloatType()),
    ("keysignatureconfidence", FloatType()),
    ("tempo", FloatType()),
    ("timesignature", FloatType()),
    ("timesignatureconfidence", FloatType()),
    ("title", StringType()),
)

TABLES = {
    "plays": PLAYS,
    "members": MEMBERS,
    "member_history": MEMBER_HISTORY,
    "songs": SONGS,
    "song_info": SONG_INFO,
    "song_lines": LINES,
    "pair_lines": LINES,
    "genre_lines": LINES,
    "audio_lines": LINES,
    "audio_features": AUDIO_FEATURES,
}
