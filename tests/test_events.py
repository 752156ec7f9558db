"""Card kinds read from free text, and event deduplication, on made-up events."""

from talentscan.operators import events

SCHEMA = (
    "game_event_id string, date string, game_id long, minute int, type string, club_id long, player_id long, "
    "description string, player_in_id long, player_assist_id long"
)

# Made-up events: id, type, description, expected card kind.
CASES = [
    ("e1", "Cards", "1. Yellow card, Foul", "yellow"),
    ("e2", "Cards", "2. SECOND YELLOW, Time wasting", "second_yellow"),
    ("e3", "Cards", "Red card , Violent conduct", "red"),
    ("e4", "Cards", "Second yellow then red card", "second_yellow"),
    ("e5", "Cards", None, None),
    ("e6", "Cards", "Unsporting behaviour", None),
    ("e7", "Goals", "Yellow card mentioned in a goal", None),
    ("e8", "Substitutions", None, None),
]


def test_card_kinds_and_duplicates(spark):
    rows = [(i, "2024-03-01 ", 1, -1 if i == "e8" else 10, t, 1, 5, d, None, None) for i, t, d, _ in CASES]
    raw = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = {r.game_event_id: r for r in events.clean_game_events(raw).collect()}
    assert len(got) == len(CASES)
    for event_id, _, _, kind in CASES:
        assert got[event_id].card_kind == kind, event_id
    assert got["e8"].minute_known is False and got["e1"].minute_known is True
    assert str(got["e1"].date) == "2024-03-01"
    counts = events.card_events_per_player(events.clean_game_events(raw)).first()
    assert (counts.yellows, counts.second_yellows, counts.reds, counts.unclassified) == (1, 2, 1, 2)
