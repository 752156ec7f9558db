"""Column profiles on a made-up players table, counted by hand."""

from talentscan.operators import quality


def test_profile_counts_nulls_blanks_invalid_and_distinct(spark):
    # Made-up rows: blank and padded text, unparseable dates and heights, a repeated row.
    rows = [
        (1, "2004-03-05 00:00:00", " 183 "),
        (2, "2001-02-30", "n/a"),
        (3, "  ", ""),
        (4, None, None),
        (4, None, None),
        (5, "2004", "183.0"),
    ]
    players = spark.createDataFrame(rows, "player_id long, date_of_birth string, height_in_cm string")
    got = {r.column_name: r for r in quality.data_quality_report({"players": players}).collect()}
    dob, height, pid = got["date_of_birth"], got["height_in_cm"], got["player_id"]
    assert (dob.row_count, dob.null_count, dob.blank_count, dob.invalid_count, dob.distinct_count) == (6, 2, 1, 2, 4)
    assert (height.null_count, height.blank_count, height.invalid_count, height.distinct_count) == (2, 1, 1, 4)
    assert (pid.null_count, pid.blank_count, pid.invalid_count, pid.distinct_count) == (0, 0, 0, 5)
    assert {r.table_name for r in got.values()} == {"players"}


def test_empty_table_has_a_row_of_zeros_per_column(spark):
    clubs = spark.createDataFrame([], "club_id long, name string")
    got = sorted(tuple(r) for r in quality.data_quality_report({"clubs": clubs}).collect())
    assert got == [("clubs", "club_id", 0, 0, 0, 0, 0), ("clubs", "name", 0, 0, 0, 0, 0)]
