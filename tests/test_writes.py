"""Tables that jobs write: replacement, failure midway, quarantine, and streams that stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from reports import ITEM_SCHEMA, item_line

from usagelens import jobs
from usagelens.plans import items, merge
from usagelens.sources.tables import current_table, latest_partitions, publish_table

FILES = "file_id bigint, file_name string, report_kind string, report_year int, header array<string>, delivered_at timestamp, declared_rows bigint"


def manifest(spark, *files: tuple[int, int]):
    """Item files (file_id, report_year), delivered one day apart in the given order."""
    rows = [(f, f"{f}.csv", "items", y, ["Item"], dt.datetime(2024, 1, 1 + i), 1) for i, (f, y) in enumerate(files)]
    return spark.createDataFrame(rows, FILES)


def test_a_later_write_replaces_the_table(spark, tmp_path):
    table = str(tmp_path / "t")
    assert current_table(spark, table) is None
    publish_table(spark.range(3), table)
    publish_table(spark.range(10, 12), table)
    assert sorted(r.id for r in current_table(spark, table).collect()) == [10, 11]


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    lines = [item_line("i", "P", "Article", "2020", 2021, {1: 5}, file_id=1), item_line("i", "P", "Article", "2020", 2021, {1: 9}, file_id=2)]
    reports, files = spark.createDataFrame(lines, ITEM_SCHEMA), manifest(spark, (1, 2021), (2, 2021))
    merge.merge_run(spark, reports, files, state, max_files=1)

    def broken(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(merge, "commit_version", broken)
        with pytest.raises(OSError):
            merge.merge_run(spark, reports, files, state)
    assert [(r.downloads, r.file_id) for r in merge.usage_table(spark, state).collect()] == [(5, 1)]
    assert [(r.downloads, r.file_id) for r in merge.merge_all(spark, reports, files, state).collect()] == [(9, 2)]


def test_a_merge_rewrites_only_the_years_its_files_report(spark, tmp_path):
    state = str(tmp_path / "state")
    lines = [item_line("i", "P", "Article", "2020", y, {1: n}, file_id=f) for f, y, n in ((1, 2020, 5), (2, 2021, 6), (3, 2021, 7))]
    # The last file reports a month of its own and leaves the cell of January empty.
    lines.append(item_line("i", "P", "Article", "2020", 2021, {2: 8}, file_id=4))
    reports, files = spark.createDataFrame(lines, ITEM_SCHEMA), manifest(spark, (1, 2020), (2, 2021), (3, 2021), (4, 2021))
    merge.merge_run(spark, reports, files, state, max_files=2)
    before = latest_partitions(spark, state, "usage", "year")
    merge.merge_run(spark, reports, files, state, max_files=1)
    after = latest_partitions(spark, state, "usage", "year")
    assert set(before) == set(after) == {"2020", "2021"}
    assert before["2020"] == after["2020"] and before["2021"] != after["2021"]
    in_steps = {tuple(r) for r in merge.merge_all(spark, reports, files, state).collect()}
    at_once = {tuple(r) for r in merge.merge_all(spark, reports, files, str(tmp_path / "other")).collect()}
    assert in_steps == at_once and {(r[3].isoformat(), *r[4:]) for r in at_once} == {("2020-01-01", 5, 1), ("2021-01-01", 7, 3), ("2021-02-01", 8, 4)}


def test_usage_is_written_without_sorting_it_by_year(spark, tmp_path, monkeypatch):
    lines = [item_line("i", "P", "Article", "2020", y, {1: y}, file_id=y) for y in (2021, 2022)]
    spark.createDataFrame(lines, ITEM_SCHEMA).write.parquet(str(tmp_path / "in/item_reports.parquet"))
    manifest(spark, (2021, 2021), (2022, 2022)).write.parquet(str(tmp_path / "in/report_files.parquet"))
    sorted_by = []
    monkeypatch.setattr(jobs, "publish_table", lambda df, path, partition_by=(): sorted_by.extend(partition_by) or publish_table(df, path, partition_by))
    usage = jobs.ingest_item_reports(spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out"))
    assert not sorted_by and {(r.report_year, r.downloads) for r in usage.where("downloads > 0").collect()} == {(2021, 2021), (2022, 2022)}


def test_merged_values_are_summed_without_titles(spark):
    reports = spark.createDataFrame([item_line("i", "P", "Article", "2020", 2021, {1: 5}, file_id=1)], ITEM_SCHEMA)
    values = merge.file_values(reports, manifest(spark, (1, 2021)).select("file_id", "delivered_at"))
    keys = [x for x in values._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(keys" in x]
    assert keys and not [x for x in keys if "title#" in x]


def test_lines_that_fill_different_columns_are_different_to_the_stream(spark, tmp_path):
    lines = [item_line("i", "P", "Article", "2020", 2021, {m: 5}, file_id=1) for m in (1, 2, 2)]
    spark.createDataFrame(lines, ITEM_SCHEMA).write.parquet(str(tmp_path / "in/item_reports.parquet"))
    usage = jobs.usage_stream_ingest(spark, str(tmp_path / "in"), work_dir=str(tmp_path / "work")).collect()
    assert sorted((r.month.month, r.downloads) for r in usage) == [(1, 5), (2, 5)]


def test_bad_lines_are_kept_apart_with_their_reason(spark, tmp_path):
    lines = [item_line("i", "P", "Article", "2020", 2021, {1: 5}, file_id=f) for f in (1, 7)]
    lines.append(item_line("k", "P", "Article", "2020", 2022, {1: 5}, file_id=1))
    spark.createDataFrame(lines, ITEM_SCHEMA).write.parquet(str(tmp_path / "in/item_reports.parquet"))
    manifest(spark, (1, 2021)).write.parquet(str(tmp_path / "in/report_files.parquet"))
    usage = jobs.ingest_item_reports(spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out"))
    assert {r.item_id for r in usage.collect()} == {"i"}
    bad = current_table(spark, str(tmp_path / "out/item_quarantine")).collect()
    assert len({r.reason for r in bad}) == 2 and sorted((r.file_id, r.report_year) for r in bad) == [(1, 2022), (7, 2021)]


def test_a_stream_over_a_table_folder_restarts_without_repeating_lines(spark, tmp_path):
    table, work = str(tmp_path / "in/item_reports.parquet"), str(tmp_path / "work")
    spark.createDataFrame([item_line("i", "P", "Article", "2020", 2021, {1: 5}, file_id=1)], ITEM_SCHEMA).write.parquet(table)
    first = jobs.usage_stream_ingest(spark, str(tmp_path / "in"), work_dir=work).collect()
    assert [(r.downloads, r.n_items) for r in first] == [(5, 1)]
    # A resent copy of the line and a new one arrive after the first run.
    later = [item_line(i, "P", "Article", "2020", 2021, {1: n}, file_id=2) for i, n in (("i", 5), ("k", 3))]
    spark.createDataFrame(later, ITEM_SCHEMA).write.mode("append").parquet(table)
    again = jobs.usage_stream_ingest(spark, str(tmp_path / "in"), work_dir=work).collect()
    assert [(r.downloads, r.n_items) for r in again] == [(8, 2)]


def test_a_stream_takes_many_small_files_in_one_batch(spark, tmp_path):
    lines = [item_line(i, "P", "Article", "2020", 2021, {1: 5}, file_id=1) for i in "abcd"]
    spark.createDataFrame(lines, ITEM_SCHEMA).repartition(4, "item_id").write.parquet(str(tmp_path / "in/item_reports.parquet"))
    usage = jobs.usage_stream_ingest(spark, str(tmp_path / "in"), work_dir=str(tmp_path / "work")).collect()
    assert [(r.downloads, r.n_items) for r in usage] == [(20, 4)] and len(list((tmp_path / "work/cells").iterdir())) == 1
