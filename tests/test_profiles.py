"""Profile quarantine and duplicate report on made-up repeated and conflicting rows."""

from talentscan.operators import ingest, quality

SCHEMA = (
    "player_id long, name string, date_of_birth string, position string, sub_position string, foot string, "
    "height_in_cm string, contract_expiration_date string, market_value_in_eur string, "
    "highest_market_value_in_eur string, current_club_id long, current_club_name string, "
    "country_of_citizenship string, image_url string, url string"
)


def _row(pid, height="180", foot="right"):
    return (pid, f"P{pid}", "2004-01-01", "Attack", "Centre-Forward", foot, height, None, "1000", None, 1, "Club",
            "Land", f"img/{pid}", f"p/{pid}")


def test_exact_repeats_are_kept_once_and_conflicts_are_quarantined(spark):
    # Made-up profiles: 1 once, 2 repeated exactly, 3 conflicting only in a NULL field,
    # 4 conflicting in height text that types to the same number, 5 conflicting in height.
    rows = [
        _row(1),
        _row(2), _row(2),
        _row(3), _row(3, foot=None),
        _row(4, height="183"), _row(4, height="183.0"),
        _row(5, height="183"), _row(5, height="190"),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    kept = sorted(r.player_id for r in ingest.player_profiles(ingest.typed_players(raw)).collect())
    assert kept == [1, 2, 4]
    dupes = {r.player_id: r for r in quality.duplicate_player_profiles(raw).collect()}
    assert sorted(dupes) == [2, 3, 4, 5]
    assert (dupes[2].row_count, dupes[2].distinct_rows, dupes[2].conflicting) == (2, 1, False)
    assert dupes[3].conflicting and dupes[4].conflicting and dupes[5].conflicting
