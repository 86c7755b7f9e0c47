"""Explicit schemas of the input tables.

Reading with a fixed schema keeps the plans stable whatever the files say, lets
Spark skip schema inference and makes a column of the wrong type fail at read time.
"""

from pyspark.sql import types as T

MATCH_KEY = ["tourn", "rnd", "tabl"]
SEGMENT_KEY = MATCH_KEY + ["segment"]
BOARD_KEY = SEGMENT_KEY + ["board"]

TOURNAMENTS = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("boardspersegment", T.IntegerType()),
    T.StructField("start_ts", T.TimestampType()),
])

SCORES = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("rnd", T.IntegerType()),
    T.StructField("tabl", T.IntegerType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("board", T.IntegerType()),
    T.StructField("room", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("mecz", T.IntegerType()),
    T.StructField("entered_at", T.TimestampType()),
])

MATCHES = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("rnd", T.IntegerType()),
    T.StructField("tabl", T.IntegerType()),
    T.StructField("corrh", T.DoubleType()),
    T.StructField("corrv", T.DoubleType()),
    T.StructField("vph", T.DoubleType()),
    T.StructField("vpv", T.DoubleType()),
])

TABVP = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("dimp", T.IntegerType()),
    T.StructField("vpns", T.DoubleType()),
    T.StructField("vpew", T.DoubleType()),
])

CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tourn", T.LongType()),
    T.StructField("rnd", T.IntegerType()),
    T.StructField("tabl", T.IntegerType()),
    T.StructField("old_corrh", T.DoubleType()),
    T.StructField("new_corrh", T.DoubleType()),
    T.StructField("old_corrv", T.DoubleType()),
    T.StructField("new_corrv", T.DoubleType()),
    T.StructField("by_engine", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("note", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("rnd", T.IntegerType()),
    T.StructField("tabl", T.IntegerType()),
    T.StructField("h_adj", T.DoubleType()),
    T.StructField("v_adj", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "tournaments": TOURNAMENTS,
    "scores": SCORES,
    "matches": MATCHES,
    "tabvp": TABVP,
    "changes": CHANGES,
    "ledger": LEDGER,
}

TEAMS = T.StructType([
    T.StructField("team", T.LongType()),
    T.StructField("tourn", T.LongType()),
    T.StructField("name", T.StringType()),
])

LINEUPS = T.StructType([
    T.StructField("tourn", T.LongType()),
    T.StructField("rnd", T.IntegerType()),
    T.StructField("tabl", T.IntegerType()),
    T.StructField("home_team", T.LongType()),
    T.StructField("visitors_team", T.LongType()),
])

# Who plays; scoring does without these tables, reports for players need them.
PLAYER_SCHEMAS = {"teams": TEAMS, "lineups": LINEUPS}
