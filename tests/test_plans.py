"""Physical plans: one scan per input, pruned columns, pushed filters, no Python in the hot path."""

import re

from talentscan.plans import  reports, scouting

from .conftest import tables_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str, table: str) -> list[str]:
    blocks = re.findall(r"Scan parquet.*?\n(?:.*\n)*?ReadSchema: (struct<[^\n]*>)", plan)
    locations = re.findall(r"Location: InMemoryFileIndex \[([^\]]*)\]", plan)
    return [schema for schema, where in zip(blocks, locations) if where.endswith(f"/{table}.parquet")]


def test_report_scans_each_input_once_without_python(spark, capsys):
    plan = _plan(scouting.report(spark, tables_dir("sf0.01")), capsys)
    assert len(_read_schemas(plan, "appearances")) == 1
    assert len(_read_schemas(plan, "players")) == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scoring_reads_only_needed_appearance_columns(spark, capsys):
    plan = _plan(scouting.gem_scores(spark, tables_dir("sf0.01")), capsys)
    (schema,) = _read_schemas(plan, "appearances")
    assert "player_name" not in schema and "player_club_id" not in schema and "game_id" not in schema
    assert "minutes_played" in schema and "competition_id" in schema


def test_appearance_reduction_combines_before_the_shuffle(spark, capsys):
    plan = _plan(scouting.current_appearances(spark, tables_dir("sf0.01")), capsys)
    assert "partial_max" in plan


def test_top_k_does_not_sort_everything(spark, capsys):
    plan = _plan(reports.top_gems(spark, tables_dir("sf0.01")), capsys)
    assert "TakeOrderedAndProject" in plan


def test_top_per_group_ranks_salted_buckets_first(spark, capsys):
    plan = _plan(reports.top_by_sub_position(spark, tables_dir("sf0.01")), capsys)
    assert re.search(r"hashpartitioning\(sub_position#\d+, _salt#\d+", plan)
