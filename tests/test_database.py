"""Tests for JDBC publishing, using an in-process embedded Derby database."""

import pytest
from py4j.protocol import Py4JJavaError

from storytide.operators.timeline import latest_poll
from storytide.plans.gold import store_gold
from storytide.plans.publish import (
    get_configured_database,
    create_embedded_database,
    export_dataset,
    publish,
    run_publish_to_database,
)
from storytide.schemas import COMMENTS, SNAPSHOTS, STOPWORDS, TableSpec
from storytide.session import create_local_dataframe
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse
from tests.support import NOW, ago, comment, frame, collect_sorted_tuples

PAIRS = TableSpec("pairs", "id bigint, value int", key=("id",))


def test_published_tables_round_trip(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    database = create_embedded_database(spark)
    warehouse = Warehouse.scratch(spark, dataset)
    store_gold(warehouse, latest_poll(dataset.snapshots))
    incremental_counts, backfill_counts = (
        collect_sorted_tuples(publish(warehouse, database, since))
        for since in (NOW, None)
    )
    assert all(
        a[1] > 0 and a[1] + b[1] == b[2]
        for a, b in zip(incremental_counts, backfill_counts, strict=True)
    )
    assert [name for name, inserted, _ in backfill_counts if inserted] == [
        "comments",
        "story_snapshots",
    ]
    for table in (warehouse.keywords, warehouse.velocity, warehouse.domains):
        assert collect_sorted_tuples(
            database.read(table.layout)
        ) == collect_sorted_tuples(table.read())
    export_dataset(database, str(tmp_path))
    for spec in (SNAPSHOTS, COMMENTS, STOPWORDS):
        assert collect_sorted_tuples(
            Dataset(spark, str(tmp_path)).read(spec)
        ) == collect_sorted_tuples(dataset.read(spec))


def test_insert_skips_existing_keys_and_deduplicates_staged_rows(spark):
    database = create_embedded_database(spark)
    assert (
        database.insert_new(
            create_local_dataframe(spark, [(1, 1), (1, 1)], PAIRS.ddl), PAIRS
        )
        == 1
    )
    assert (
        database.insert_new(
            create_local_dataframe(spark, [(1, 9), (2, 2)], PAIRS.ddl), PAIRS
        )
        == 1
    )
    assert collect_sorted_tuples(database.read(PAIRS)) == [(1, 1), (2, 2)]


def test_constraint_violation_rolls_back_entire_load(spark):
    database = create_embedded_database(spark)
    with database.statement() as statement:
        statement.execute(
            'CREATE TABLE pairs ("id" BIGINT, "value" INT CHECK ("value" < 99))'
        )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.insert_new(
            create_local_dataframe(spark, [(n, n) for n in range(100)], PAIRS.ddl),
            PAIRS,
        )
    assert database.count(PAIRS) == 0


def test_missing_jdbc_url_error_includes_config_key(spark):
    with pytest.raises(ValueError, match="spark.storytide.jdbc.url"):
        get_configured_database(spark)


def test_publish_preserves_existing_table_schema(spark, warehouse, tmp_path):
    database = create_embedded_database(spark)
    export_dir = str(tmp_path / "exported")
    with database.statement() as statement:
        statement.execute(
            'CREATE TABLE comments ("comment_id" BIGINT, "story_id" BIGINT, "author" CLOB, '
            '"text" CLOB, "submitted_at" TIMESTAMP, "flagged" BOOLEAN DEFAULT FALSE)'
        )
    late_comment = comment(7, "seen late", ago(days=1), first_polled_at=NOW)
    warehouse.table(COMMENTS).append(frame(spark, COMMENTS, [late_comment]))
    publish(warehouse, database)
    export_dataset(database, export_dir)
    actual = collect_sorted_tuples(
        Dataset(spark, export_dir).comments, "comment_id", "first_polled_at"
    )
    assert actual == [(7, ago(days=1))]


def test_rejects_table_missing_key_columns(spark):
    database = create_embedded_database(spark)
    with database.statement() as statement:
        statement.execute('CREATE TABLE pairs ("value" INT)')
    with pytest.raises(ValueError, match='lacks the key columns "id"'):
        database.insert_new(create_local_dataframe(spark, [(1, 1)], PAIRS.ddl), PAIRS)
