"""Declared schemas of every table the service reads or writes."""

from pyspark.sql import types as T

SONGS = T.StructType([
    T.StructField("song_ord", T.LongType()),
    T.StructField("song_mid", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("singer", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("total_plays", T.LongType()),
])

# The ten song attributes a log row copies from its song.
SONG_ATTRIBUTES = ["song_id", "song", "singer", "singer_id", "album", "release_year",
                   "comment_count", "comment_level", "genre", "song_language"]

INTERACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("song_mid", T.StringType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("singer", T.StringType()),
    T.StructField("singer_id", T.LongType()),
    T.StructField("album", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("comment_level", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("song_language", T.StringType()),
    T.StructField("counts_level", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("blacklist", T.StringType()),
])

USER_FACTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

ITEM_FACTORS = T.StructType([
    T.StructField("song_mid", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

COMPLETIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("answer", T.StringType()),
])

FEEDBACK = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("song_mid", T.StringType()),
    T.StructField("action", T.StringType()),
])

SIGNUPS = T.StructType([
    T.StructField("signup_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
])

DICTIONARY = T.StructType([
    T.StructField("line", T.StringType()),
])

TABLES = {
    "songs": SONGS,
    "interactions": INTERACTIONS,
    "users": USERS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "requests": REQUESTS,
    "completions": COMPLETIONS,
    "feedback": FEEDBACK,
    "signups": SIGNUPS,
    "dictionary": DICTIONARY,
}
