"""Raw JSON match files: typed rows with keys from the file names, unreadable files set aside.

A file's dataset is the first folder of its path, and its edition and match are
named in the path as ed_<edition>_m_<match>.  Values are read one by one, so one that
does not fit its column becomes NULL and never drops its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Where each dataset keeps its rows; a match header is one row as a whole.
ROW_LISTS = {
    "match_header": [],
    "boxscore": ["teamBoxscores", "statsByPeriods", "stats.players"],
    "play_by_play": ["plays"],
    "match_shots": ["shotPoints"],
}

BOX_COUNTS = [
    "points", "free_throws_made", "free_throws_attempted", "two_pointers_made", "two_pointers_attempted",
    "three_pointers_made", "three_pointers_attempted", "dunks", "assists", "off_rebounds", "def_rebounds",
    "total_rebounds", "steals", "turnovers", "blocks", "received_blocks", "personal_fouls", "fouls_drawn",
    "plus_minus", "rating",
]


def _camel(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(part.capitalize() for part in rest)


def text(value: str, path: str) -> Column:
    return F.try_variant_get(F.col(value), f"$.{path}", "string")


def number(value: str, path: str, kind: str) -> Column:
    """A whole number, plain or quoted, with white space around it; anything else is NULL."""
    plain = F.regexp_replace(text(value, path), r"^\s+|\s+$", "")
    # As text, the JSON number 5.0 would read 5, so its type counts too.
    is_whole = F.schema_of_variant(F.try_variant_get(F.col(value), f"$.{path}", "variant")).isin("BIGINT", "STRING")
    return F.when(is_whole & plain.rlike(r"^[+-]?[0-9]+$"), plain.try_cast(kind))


def flag(value: str, path: str) -> Column:
    plain = text(value, path)
    return F.when(plain.isin("true", "false"), plain == "true")


def elements(value: Column, path: str) -> Column:
    """The elements of a list in a JSON value; no elements if it is anything else."""
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "array<variant>"), F.array().cast("array<variant>"))


def parse_object(files: DataFrame) -> DataFrame:
    """Adds json: the content, if it is exactly one complete JSON object, else NULL."""
    # Inside a larger object, content that is cut off or goes on after its end shows:
    # the object does not parse, or has other keys than these two.
    whole = F.try_parse_json(F.concat(F.lit('{"file":'), "content", F.lit(',"complete":true}')))
    keys = F.map_keys(F.try_variant_get("whole", "$", "map<string,variant>"))
    is_object = F.col("content").rlike(r"^[ \t\r\n]*\{") & (F.array_sort(keys) == F.array(F.lit("complete"), F.lit("file")))
    return files.withColumn("whole", whole).withColumn(
        "json", F.when(is_object, F.try_variant_get("whole", "$.file", "variant"))).drop("whole")


def read_files(files: DataFrame) -> DataFrame:
    """Each file with dataset, edition_id, match_id and json, which is NULL if the file is rejected.

    A file is accepted if its dataset is known and its content is exactly one JSON object.
    """
    ids = r"ed_([0-9]+)_m_([0-9]+)"
    found = F.col("file_path").rlike(ids)
    named = lambda group: F.when(found, F.regexp_extract("file_path", ids, group).try_cast("bigint"))
    dataset = F.substring_index("file_path", "/", 1)
    return parse_object(files).select(
        "file_path", "fetched_at", "content", dataset.alias("dataset"), named(1).alias("edition_id"),
        named(2).alias("match_id"), F.when(dataset.isin(*ROW_LISTS), F.col("json")).alias("json"))


def file_rows(read: DataFrame, dataset: str) -> DataFrame:
    """One row per row of the accepted files of a dataset, as row (JSON), with the values above it as above_1, ..."""
    rows = read.where((F.col("dataset") == dataset) & F.col("json").isNotNull()).select(
        "file_path", "fetched_at", "edition_id", "match_id", F.col("json").alias("row"))
    for depth, path in enumerate(ROW_LISTS[dataset]):
        rows = rows.withColumnRenamed("row", f"above_{depth}").withColumn("row", F.explode(elements(F.col(f"above_{depth}"), path)))
    return rows


def load_report(read: DataFrame) -> DataFrame:
    """One row per file: dataset, ids, whether it was loaded or rejected, and how many rows it gives."""
    def count(value: Column, paths: list[str]) -> Column:
        if len(paths) == 1:
            return F.size(elements(value, paths[0])).cast("bigint")
        return F.aggregate(elements(value, paths[0]), F.lit(0).cast("bigint"), lambda n, v: n + count(v, paths[1:]))

    rows = F.lit(1).cast("bigint")
    for dataset, paths in ROW_LISTS.items():
        if paths:
            rows = F.when(F.col("dataset") == dataset, count(F.col("json"), paths)).otherwise(rows)
    loaded = F.col("json").isNotNull()
    return read.select("file_path", "dataset", "edition_id", "match_id",
                       F.when(loaded, "loaded").otherwise("rejected").alias("status"),
                       F.when(loaded, rows).otherwise(0).cast("bigint").alias("rows"))


def boxscore_lines(read: DataFrame) -> DataFrame:
    """One typed line per match, team, period and player of the box-score files."""
    return file_rows(read, "boxscore").select(
        "edition_id", "match_id", number("above_1", "team.id", "bigint").alias("team_id"),
        number("above_1", "team.clubId", "bigint").alias("club_id"), number("above_2", "quarter", "int").alias("quarter"),
        number("row", "player.id", "bigint").alias("player_id"), text("row", "player.nickname").alias("nickname"),
        text("row", "player.shirtNumber").alias("shirt_number"), text("row", "player.gameRole").alias("game_role"),
        flag("row", "isStarted").alias("is_starter"), text("row", "playTime").alias("play_time"),
        *[number("row", _camel(name), "int").alias(name) for name in BOX_COUNTS])


#: Attributes of a side in a header file, and their columns after home_team_ or away_team_.
SIDE_TEXTS = {
    "fullName": "full_name", "shortName": "short_name", "abbreviatedName": "abbr", "primaryColorHex": "primary_color",
    "textColorHex": "text_color", "logo": "logo", "logoAlt": "logo_alt", "secondaryLogo": "secondary_logo",
    "shirtColor": "shirt_color", "shirtTextColor": "shirt_text_color",
}


def header_lines(read: DataFrame) -> DataFrame:
    """One typed line per match-header file, with all attributes of both sides.

    The start is local time as written; an offset behind it is dropped.
    """
    sides = [column for side in ("home", "away") for column in (
        number("row", f"teams.{side}.id", "bigint").alias(f"{side}_team_id"),
        number("row", f"teams.{side}.clubId", "bigint").alias(f"{side}_team_club_id"),
        *[text("row", f"teams.{side}.{name}").alias(f"{side}_team_{column}") for name, column in SIDE_TEXTS.items()])]
    return file_rows(read, "match_header").select(
        "edition_id", "match_id", number("row", "competitionId", "bigint").alias("competition_id"),
        text("row", "start").try_cast("timestamp_ntz").alias("match_start_time"),
        text("row", "matchStatus").alias("match_status"), flag("row", "isOnHalfTime").alias("is_on_half_time"),
        text("row", "timeLeft").alias("time_left"), number("row", "currentQuarter", "int").alias("current_quarter"),
        *[number("row", f"current{side}{what}", "int").alias(f"current_{side.lower()}_{what.lower()}")
          for what in ("Score", "Bonus") for side in ("Home", "Away")],
        text("row", "highLightsVideoURL").alias("highlights_video_url"), *sides)


def _moment() -> list[Column]:
    counts = [number("row", _camel(c), "int").alias(c) for c in ("quarter", "minute", "second", "score_home", "score_away")]
    return [number("row", "playType", "int").alias("play_type_id"), number("row", "playerLicenseId", "bigint").alias("player_id"),
            flag("row", "local").alias("is_home"), *counts]


def play_lines(read: DataFrame) -> DataFrame:
    """One typed line per event of the play-by-play files."""
    return file_rows(read, "play_by_play").select(
        "edition_id", "match_id", number("row", "order", "bigint").alias("event_order"), *_moment())


def shot_lines(read: DataFrame) -> DataFrame:
    """One typed line per shot of the shot-chart files."""
    return file_rows(read, "match_shots").select(
        "edition_id", "match_id", number("row", "id", "bigint").alias("shot_id"), *_moment(),
        text("row", "posX").try_cast("double").alias("pos_x"), text("row", "posY").try_cast("double").alias("pos_y"))


def parse_files(files: DataFrame, target: str) -> DataFrame:
    """Parses each file once and keeps the result under target, in a folder per dataset; see read_files."""
    kind = F.when(F.col("json").isNull(), "rejected").otherwise(F.col("dataset"))
    read = read_files(files).withColumn("kind", kind)
    read.write.partitionBy("kind").parquet(f"{target}/files")
    return files.sparkSession.read.schema(read.schema).parquet(f"{target}/files")


def load_files(files: DataFrame, target: str) -> DataFrame:
    """Writes the typed lines of each dataset and the rejected files with their text under target; returns the report."""
    read = parse_files(files, target)
    tables = {"match_header": header_lines, "boxscore": boxscore_lines, "play_by_play": play_lines, "match_shots": shot_lines}
    for name, lines in tables.items():
        lines(read.where(F.col("kind") == name)).write.parquet(f"{target}/{name}")
    read.where("kind = 'rejected'").select("file_path", "fetched_at", "content").write.parquet(f"{target}/rejected")
    return load_report(read)


def match_feeds(read: DataFrame) -> dict[str, DataFrame]:
    """The match feeds of a Warehouse, from the files that name their edition and match.

    Of several header files of a match, the one loaded last counts; of other files the one
    loaded first, as deliveries of details are never replaced.  A header also stands for the
    match's fixture.  What the files do not tell is NULL.
    """
    named = read.where("json is not null and edition_id is not null and match_id is not null")
    loaded = F.unix_micros("fetched_at")
    order = F.when(F.col("dataset") == "match_header", -loaded).otherwise(loaded)
    best = Window.partitionBy("dataset", "match_id").orderBy(order, "file_path")
    chosen = named.select("dataset", "match_id", "file_path", F.row_number().over(best).alias("place")).where("place = 1")
    read = named.join(chosen.select("file_path"), "file_path", "left_semi")

    def info(side: str) -> Column:
        own = lambda name: text("row", f"teams.{side}.{name}")
        return F.struct(
            own("fullName").alias("full_name"), own("shortName").alias("short_name"),
            own("abbreviatedName").alias("abbreviated_name"), own("primaryColorHex").alias("primary_color"),
            own("textColorHex").alias("text_color"), own("logo").alias("logo_url"),
            *_unknown("head_coach string, assistant_coaches array<string>")).alias(f"{side}_info")

    keys = ["match_id", "edition_id", "fetched_at"]
    read_as = lambda path, kind, name: number("row", path, kind).alias(name)
    headers = file_rows(read, "match_header").select(
        *keys, read_as("competitionId", "bigint", "competition_id"), text("row", "start").try_cast("timestamp_ntz").alias("start_time"),
        text("row", "matchStatus").alias("match_status"), flag("row", "isOnHalfTime").alias("is_half_time"),
        text("row", "timeLeft").alias("time_left"), read_as("currentQuarter", "int", "current_quarter"),
        flag("row", "availableContent.playbyplay").alias("has_play_by_play"), info("home"), info("away"),
        *[column for side in ("home", "away") for column in (
            read_as(f"teams.{side}.id", "bigint", f"{side}_team_id"), read_as(f"teams.{side}.clubId", "bigint", f"{side}_club_id"),
            read_as(f"current{side.capitalize()}Score", "int", f"{side}_score"),
            read_as(f"current{side.capitalize()}Bonus", "int", f"{side}_bonus"))],
        *_unknown("arena string, attendance int, referees array<string>"))
    fixtures = headers.select(
        *keys, "competition_id", "match_status", "home_team_id", "away_team_id", "home_club_id", "away_club_id",
        *_unknown("round_id bigint, round_number int, round_type string, group_id bigint, subphase_id bigint,"
                  " subphase_number int, week_id bigint, home_wins int, home_losses int, away_wins int, away_losses int,"
                  " serie_data string"))
    box_lines = file_rows(read, "boxscore").select(
        *keys, number("above_1", "team.id", "bigint").alias("team_id"), number("above_1", "team.clubId", "bigint").alias("club_id"),
        number("above_2", "quarter", "int").alias("quarter"), read_as("player.id", "bigint", "player_id"),
        *[text("row", f"player.{_camel(c)}").alias(c) for c in ("nickname", "first_name", "last_name", "shirt_number", "game_role")],
        flag("row", "player.isLicenseActive").alias("is_license_active"), flag("row", "isStarted").alias("is_starter"),
        flag("row", "onCourt").alias("on_court"), text("row", "playTime").alias("play_time"),
        *[read_as(_camel(c), "int", c) for c in BOX_COUNTS])
    plays = file_rows(read, "play_by_play").select(
        *keys, read_as("order", "bigint", "event_order"), *_moment(), *_unknown("play_tag string, license_type string"))
    shots = file_rows(read, "match_shots").select(
        *keys, text("row", "id").alias("shot_id"), number("above_0", "competitionId", "bigint").alias("competition_id"),
        *_moment(), text("row", "posX").try_cast("double").alias("pos_x"), text("row", "posY").try_cast("double").alias("pos_y"))
    return {
        "fixtures": fixtures, "match_headers": headers, "box_lines": box_lines.where("player_id is not null"),
        "plays": plays.withColumnRenamed("play_type_id", "play_type").where("event_order is not null"),
        "shots": shots.withColumn("play_type", F.col("play_type_id").cast("string")).drop("play_type_id"),
    }


def _unknown(columns: str) -> list[Column]:
    """NULL columns, given as in a table definition."""
    return [F.lit(None).cast(kind).alias(name) for name, kind in (c.strip().split(" ", 1) for c in columns.split(","))]
