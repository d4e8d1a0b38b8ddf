"""Season catalogue and fixture lists read from nested files made up for this test."""

from datetime import date

from courtside.sources import season_files

CATALOGUE = """{"currentEditionId": 90, "competitions": [{"editions": [
    {"id": 90, "seasonStartYear": 2025, "weeks": [{"id": "4", "description": " Día 1 ", "startDate": "2025-10-01"}, null]},
    {"id": 89, "weeks": null}, {"id": 88}]}]}"""
ROUND = """{"matches": [{"id": 7, "roundType": "final", "homeTeam": {"id": 1}, "awayTeam": null, "homeCurrentWins": 2.5,
    "serieData": "{\\"a\\":  1}"}, {"id": 8, "homeClubId": 99999999999999999999}]}"""


def test_both_datasets_are_loaded(spark, tmp_path):
    rows = [("competition/comp_1.json", CATALOGUE), ("matchlist/ed_90_rnd_3.json", ROUND), ("matchlist/ed_90_rnd_4.json", "{"),
            ("matchlist/x.json", '{"matches": {}}'), ("other/comp_2.json", CATALOGUE)]
    files = spark.createDataFrame([(*r, None) for r in rows], "file_path string, content string, fetched_at timestamp")
    report = {r.file_path: tuple(r)[1:] for r in season_files.load_files(files, str(tmp_path)).collect()}
    assert report == {
        "competition/comp_1.json": ("competition", 1, None, None, 2), "matchlist/ed_90_rnd_3.json": ("matchlist", None, 90, 3, 2),
        "matchlist/ed_90_rnd_4.json": ("matchlist", None, 90, 4, 0), "matchlist/x.json": ("matchlist", None, None, None, 0),
        "other/comp_2.json": ("other", 2, None, None, 0)}
    weeks = spark.read.parquet(f"{tmp_path}/competition").drop("file_path").sort("week_id").collect()
    assert [tuple(w) for w in weeks] == [(1, 90, 2025, None, 90, None, None, None),
                                         (1, 90, 2025, None, 90, 4, " Día 1 ", date(2025, 10, 1))]
    first, second = spark.read.parquet(f"{tmp_path}/matchlist").sort("match_id").collect()
    assert (first.match_id, first.edition_id, first.competition_phase, first.home_team_id) == (7, 90, "final", 1)
    assert (first.away_team_id, first.home_wins, first.serie_data, second.home_club_id) == (None, None, '{"a":  1}', None)
