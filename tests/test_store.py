"""The appearance store: merges keep the latest version, are idempotent and order-free."""

import datetime as dt

import pytest

from talentscan.session import work_dir
from talentscan.sources import store, versions

SCHEMA = (
    "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, date date, player_name string, "
    "competition_id string, goals int, assists int, minutes_played int, yellow_cards int, red_cards int, "
    "scraped_at timestamp"
)


def _row(app, goals, day, minutes=90):
    game, player = (int(x) for x in app.split("_")) if "_" in app else (0, 0)
    return (app, game, player, 1, dt.date(2024, 3, 1), "P", "GB1", goals, 0, minutes, 0, 0, dt.datetime(2024, 3, day))


# Made-up scrape rows: a correction, an exact copy, a stale late arrival, a NULL counter and an odd id.
FIRST = [_row("100_1", 1, 2), _row("100_2", 0, 2), _row("250000_3", 2, 2)]
SECOND = [_row("100_1", 2, 5), _row("100_1", 2, 5), _row("100_2", 3, 1), _row("300_4", None, 3)]
THIRD = [_row("odd-id", 1, 4), _row("250000_3", 5, 9, minutes=45)]


def _state(spark, path):
    return sorted(
        (r.appearance_id, r.goals, r.minutes_played, r.scraped_at) for r in store.read_current(spark, path).collect()
    )


def _run(spark, batches):
    path = work_dir(spark, "store-law")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SCHEMA)
        if i == 0:
            store.write_base(df, path)
        else:
            store.merge_batch(spark, path, df)
    return _state(spark, path)


def test_latest_version_wins_and_stale_rows_do_not_replace(spark):
    state = dict((a, (g, m, t)) for a, g, m, t in _run(spark, [FIRST, SECOND, THIRD]))
    assert state["100_1"][0] == 2
    assert state["100_2"][0] == 0
    assert state["300_4"][0] is None
    assert state["250000_3"][:2] == (5, 45)
    assert "odd-id" in state
    assert len(state) == 5


def test_replaying_a_batch_changes_nothing(spark):
    assert _run(spark, [FIRST, SECOND, THIRD]) == _run(spark, [FIRST, SECOND, THIRD, SECOND, THIRD])


def test_result_does_not_depend_on_batching(spark):
    everything = FIRST + SECOND + THIRD
    one = _run(spark, [everything])
    assert one == _run(spark, [FIRST, SECOND, THIRD])
    assert one == _run(spark, [THIRD, SECOND, FIRST])
    assert one == _run(spark, [SECOND[:2], FIRST + THIRD, SECOND[2:]])


def test_first_merge_creates_the_store(spark):
    path = work_dir(spark, "store-new")
    store.merge_batch(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    assert len(_state(spark, path)) == 3


def test_merge_stopped_before_the_switch_loses_nothing(spark, monkeypatch):
    path = work_dir(spark, "store-stopped")
    store.merge_batch(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    before = _state(spark, path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "switch", stop)
        with pytest.raises(RuntimeError):
            store.merge_batch(spark, path, spark.createDataFrame(SECOND, SCHEMA))
    assert _state(spark, path) == before
    store.merge_batch(spark, path, spark.createDataFrame(SECOND, SCHEMA))
    assert _state(spark, path) == _run(spark, [FIRST, SECOND])


def test_only_the_asked_buckets_are_read(spark):
    path = work_dir(spark, "store-buckets")
    store.merge_batch(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    files = store.read_buckets(spark, path, [5]).inputFiles()
    assert files and all("store_bucket=5/" in file for file in files)


def test_a_part_is_written_as_one_file_however_many_tasks_hold_its_rows(spark):
    path = work_dir(spark, "few_files")
    rows = spark.range(400).repartition(8).selectExpr("id", "cast(id % 3 as int) as part")
    versions.replace_parts(rows, path, "part", [0, 1, 2])
    stored = versions.read_parts(spark, path, "part")
    assert stored.count() == 400 and len(stored.inputFiles()) == 3
