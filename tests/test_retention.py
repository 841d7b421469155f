"""Tests for archiving old silver rows and erasing deleted comments. All comments are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storytide.cli import main
from storytide.functions.json_values import without_fields
from storytide.plans import erasure
from storytide.plans.archive import append_bronze, read_poll
from storytide.plans.erasure import erase_deleted_comments, get_raw_log_table
from storytide.plans.promotion import promote
from storytide.plans.retention import expire_silver, count_silver_rows_by_day
from storytide.schemas import BRONZE, COMMENTS, SNAPSHOTS
from storytide.session import create_local_dataframe
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse
from tests.crashes import crash_after_writing
from tests.support import (
    NOW,
    ago,
    comment,
    frame,
    raw,
    snapshot,
    collect_sorted_tuples,
    write_dataset,
)

BASE_ITEM_FIELDS = {"parent": 1, "time": int(NOW.timestamp())}


def make_seeded_warehouse(spark, base_dir, **tables):
    data = Dataset(spark, write_dataset(base_dir / "input", **tables))
    return Warehouse(spark, str(base_dir / "warehouse"), data)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, warehouse.seed)


def list_parquet_files(warehouse):
    return {file for file in Path(warehouse.root).rglob("*.parquet") if file.is_file()}


def find_files_containing(warehouse, word):
    contents = {
        file: pq.ParquetFile(file).read() for file in list_parquet_files(warehouse)
    }
    return [file for file, table in contents.items() if word in str(table.to_pylist())]


def test_expiry_retains_rows_at_cutoff_and_archived_keys_are_not_reinserted(
    spark, tmp_path
):
    cutoff = ago(days=7)
    before_cutoff = ago(days=7, microseconds=1)
    warehouse = make_seeded_warehouse(
        spark,
        tmp_path,
        story_snapshots=[
            snapshot(1),
            snapshot(1, cutoff),
            snapshot(1, before_cutoff, poll_id="old"),
        ],
        story_comments=[comment(10, at=cutoff), comment(11, at=before_cutoff)],
    )
    expire_silver(warehouse)
    bronze_rows = [
        raw(1, "story", 1, {"title": "again", **BASE_ITEM_FIELDS}, poll_id="old"),
        raw(2, "comment", 11, BASE_ITEM_FIELDS),
        raw(3, "comment", 12, {"parent": 1, "time": int(ago(days=19).timestamp())}),
    ]
    promote(reopen_warehouse(warehouse), frame(spark, BRONZE, bronze_rows))
    assert collect_sorted_tuples(count_silver_rows_by_day(warehouse)) == [
        ("story_comments", date(2026, 8, 1), 0, 1, 1),
        ("story_comments", date(2026, 8, 13), 1, 1, 0),
        ("story_snapshots", date(2026, 8, 13), 1, 1, 0),
        ("story_snapshots", date(2026, 8, 20), 0, 1, 0),
    ]


def test_weekly_expiry_archives_incrementally_and_reports_superseded_paths(
    spark, warehouse, capsys
):
    for days in (16, 8, 0):
        reopen_warehouse(warehouse).snapshots.append(
            frame(spark, SNAPSHOTS, [snapshot(1, ago(days=days))])
        )
        capsys.readouterr()
        main(["expire", warehouse.root])
    warehouse = reopen_warehouse(warehouse)
    stdout = capsys.readouterr().out
    assert collect_sorted_tuples(warehouse.snapshots.read(), "polled_at") == [(NOW,)]
    archived = collect_sorted_tuples(warehouse.snapshots.archive.read(), "polled_at")
    assert archived == [(ago(days=16),), (ago(days=8),)]
    superseded_paths = warehouse.superseded()
    assert len(superseded_paths) == 2 and all(
        path in stdout for path in superseded_paths
    )
    assert not warehouse.snapshots.path.startswith(tuple(superseded_paths))


def test_nothing_expires_without_a_snapshot(spark, tmp_path):
    warehouse = make_seeded_warehouse(
        spark, tmp_path, story_comments=[comment(10, at=ago(days=19))]
    )
    expire_silver(warehouse)
    assert collect_sorted_tuples(
        count_silver_rows_by_day(warehouse), "archived_rows", "live_rows"
    ) == [(0, 1)]


def test_without_fields_removes_only_named_top_level_json_fields(spark):
    nested_array = "[" * 1100 + "1,2" + "]" * 1100
    long_string = json.dumps('a"b,' * 50_000)
    unchanged = [
        "null",
        "{}",
        "{ }",
        '"{by}"',
        '[{"by": 1}]',
        ' {"a":{"b":1,"by":2},"By":3} ',
    ]
    expected = {body: body for body in unchanged} | {
        '{"by":"x"}': "{}",
        '{"by":1,"a":1.10,"text":null,"by":2,"n":1e999}': '{"a":1.10,"n":1e999}',
        r'{"\u0062y":"x","a":"by","te\u0078t":"y"}': '{"a":"by"}',
        r'{"a":"\\","text":"},\"k\":[","b":"é{"}': r'{"a":"\\","b":"é{"}',
        '{"text":{"a":[1,{"b":2}],"c":3},"k":["by","text"]}': '{"k":["by","text"]}',
        '\n{\n "id": 1,\n "by" : "x"\n}\n': '{\n "id": 1}',
        f'{{"a":{nested_array},"text":{long_string},"b":{long_string}}}': f'{{"a":{nested_array},"b":{long_string}}}',
    }
    bodies_df = create_local_dataframe(
        spark, [(body,) for body in expected], "body string"
    )
    redacted_df = bodies_df.withColumn(
        "cut", without_fields(F.col("body"), ["by", "text"])
    )
    assert dict(collect_sorted_tuples(redacted_df)) == expected


@pytest.fixture
def deletions():
    fields_to_erase = {"by": "regret", "text": "regret"}
    fields_to_retain = {"by": "ada", "text": "fine"}
    return [
        raw(
            1, "comment", 10, BASE_ITEM_FIELDS | fields_to_erase, polled_at=ago(hours=2)
        ),
        raw(
            2,
            "comment",
            10,
            BASE_ITEM_FIELDS | {"deleted": True, "by": None},
            polled_at=ago(hours=1),
        ),
        raw(3, "comment", 10, fields_to_erase),
        raw(4, "comment", 11, BASE_ITEM_FIELDS | {"deleted": True, "text": ""}),
        raw(5, "story", 10, fields_to_retain),
        raw(
            6,
            "comment",
            12,
            BASE_ITEM_FIELDS | fields_to_retain | {"dead": True, "deleted": "true"},
        ),
        raw(7, "comment", 13, '{"deleted": true, "text": "fine", "deleted": false}'),
    ]


def test_erasure_preserves_other_data_and_is_idempotent(spark, tmp_path, deletions):
    stored_comments = [
        comment(10, "regret", author="regret"),
        comment(11),
        comment(12, "fine"),
    ]
    warehouse = make_seeded_warehouse(
        spark, tmp_path, bronze=deletions, story_comments=stored_comments
    )
    expected_report = [(10, ago(hours=1), 2, True), (11, NOW, 1, False)]
    assert collect_sorted_tuples(erase_deleted_comments(warehouse)) == expected_report

    bodies = [
        body
        for _, body in collect_sorted_tuples(
            get_raw_log_table(warehouse).read(), "bronze_id", "raw_json"
        )
    ]
    tombstone = BASE_ITEM_FIELDS | {"deleted": True}
    assert [json.loads(body) for body in bodies[:4]] == [
        BASE_ITEM_FIELDS,
        tombstone,
        {},
        tombstone,
    ]
    assert bodies[4:] == [row["raw_json"] for row in deletions[4:]]
    texts = collect_sorted_tuples(warehouse.comments.read(), "comment_id", "text")
    assert texts == [(10, None), (11, None), (12, "fine")]
    assert find_files_containing(warehouse, "regret") == [] == warehouse.superseded()

    files_before_rerun = list_parquet_files(warehouse)
    assert (
        collect_sorted_tuples(erase_deleted_comments(reopen_warehouse(warehouse)))
        == expected_report
    )
    assert all(
        pq.read_metadata(file).num_rows == 0
        for file in list_parquet_files(warehouse) - files_before_rerun
    )


def test_rerun_completes_interrupted_erasure_of_persisted_tables(
    spark, warehouse, deletions
):
    append_bronze(warehouse, frame(spark, BRONZE, deletions))
    promote(warehouse, warehouse.bronze.read())
    with crash_after_writing(COMMENTS.name):
        erase_deleted_comments(warehouse)
    main(["erase", warehouse.root])
    warehouse = reopen_warehouse(warehouse)
    erasure_log_df = warehouse.table(erasure.ERASURES).read()
    assert collect_sorted_tuples(
        erasure_log_df, "raw_rows_erased", "stored_erased"
    ) == [(1, True), (2, True)]
    assert read_poll(warehouse, "p1").count() == len(deletions)
    superseded_paths = tuple(warehouse.superseded())
    unredacted_files = find_files_containing(warehouse, "regret")
    assert unredacted_files and all(
        str(file).startswith(superseded_paths) for file in unredacted_files
    )


def test_erasure_includes_archived_comments(spark, tmp_path, deletions):
    stored_comments = [comment(10, "regret", ago(days=9))]
    tables = {
        "bronze": deletions,
        "story_snapshots": [snapshot(1)],
        "story_comments": stored_comments,
    }
    warehouse = make_seeded_warehouse(spark, tmp_path, **tables)
    expire_silver(warehouse)
    report_df = erase_deleted_comments(warehouse)
    assert collect_sorted_tuples(report_df, "comment_id", "stored_erased") == [
        (10, True),
        (11, False),
    ]
    assert collect_sorted_tuples(
        warehouse.comments.archive.read(), "comment_id", "text"
    ) == [(10, None)]


def test_rewrite_that_fails_validation_is_not_committed(
    spark, tmp_path, deletions, monkeypatch
):
    warehouse = make_seeded_warehouse(spark, tmp_path, bronze=deletions)
    monkeypatch.setattr(erasure, "without_fields", lambda body, names: F.lit("{"))
    with pytest.raises(RuntimeError, match="faulty"):
        erase_deleted_comments(warehouse)
    bodies = collect_sorted_tuples(
        get_raw_log_table(reopen_warehouse(warehouse)).read(), "bronze_id", "raw_json"
    )
    assert bodies == [(row["bronze_id"], row["raw_json"]) for row in deletions]
