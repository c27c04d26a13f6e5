"""Tests that table store commits are atomic, idempotent and non-destructive."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flightlake.session import session_defaults
from flightlake.sources import routing
from flightlake.sources.catalog import (
    append_table,
    drop_table,
    ensure_table,
    query_store,
)
from flightlake.sources.scratch import materialize
from flightlake.sources.store import TableStore
from tests.comparison import collect_sorted_rows


def test_replace_preserves_open_readers_and_old_files(spark, store):
    original_df = store.publish("t", spark.range(2))
    store.publish("t", original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(TableStore(spark, store.root).read("t")) == [
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    [unused_folder] = store.unused_folders()
    assert Path(urlparse(unused_folder).path).is_dir()


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit(batch="second") as commit:
        commit.append("a", spark.range(5))
        commit.replace("b", spark.range(5))
        raise KeyboardInterrupt
    assert (store.tables(), store.batches(), store.read("a").count()) == (["a"], {}, 1)


def test_conflicting_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.replace("t", spark.range(5))
        store.publish("t", spark.range(1))
    assert store.read("t").count() == 1


def test_tables_are_created_once_and_support_schema_evolution(spark, store):
    with store.commit(batch="first") as commit:
        commit.append("t", spark.range(1))
    with store.commit(batch="second") as commit:
        commit.create("t", StructType.fromDDL("other int"))
        commit.add_columns("t", StructType.fromDDL("id bigint, note string"))
        commit.append("t", spark.sql("SELECT 'new' AS note, 7 AS id"))
    assert collect_sorted_rows(store.read("t")) == [(0, None), (7, "new")]
    assert store.batches() == {"first": {"t": 1}, "second": {"t": 1}}


def test_routing_preserves_column_order_null_partitions_and_empty_tables(
    spark, store, exports
):
    df = spark.sql("VALUES (2020, 'a'), (NULL, 'b'), (-1, 'c') AS t(year, name)")
    tables = {"most": ["year", "name"], "last": ["name"], "none": ["year"]}
    destination = expr("if(name = 'c', 'last', 'most')")
    expected = [[(None, "b"), (2020, "a")], [("c",)], []]
    with store.commit() as commit:
        commit.route(df, destination, tables)
    assert commit.rows == {"most": 2, "last": 1, "none": 0}
    assert [collect_sorted_rows(store.read(table)) for table in tables] == expected
    assert store.unused_folders() == []

    assert exports.route(df, destination, tables, ["year"]) == commit.rows
    assert [
        collect_sorted_rows(exports.read(table), *tables[table]) for table in tables
    ] == expected
    assert all(
        sorted(exports.read(table).columns) == sorted(tables[table]) for table in tables
    )


def test_routing_writes_rows_without_sorting(untuned_spark, store, monkeypatch):
    spark = untuned_spark
    original_write = routing.write_parquet
    plans = []

    def explain_and_write(df, folder, partition_by, **metrics):
        df.limit(0).write.partitionBy(partition_by).saveAsTable("routed_alike")
        df.createOrReplaceTempView("routed_rows")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO routed_alike TABLE routed_rows").first().plan
        )
        return original_write(df, folder, partition_by, **metrics)

    monkeypatch.setattr(routing, "write_parquet", explain_and_write)
    source_df = spark.range(100).selectExpr("id", "string(id) AS name")
    tables = {"most": ["id", "name"], "rest": ["id"]}
    with store.commit() as commit:
        commit.route(source_df, expr("if(id % 10 = 0, 'rest', 'most')"), tables)
    [plan] = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(store.read("most")) == [
        (n, str(n)) for n in range(100) if n % 10
    ]
    assert collect_sorted_rows(store.read("rest")) == [(n,) for n in range(0, 100, 10)]


def test_session_defaults_persist_across_overlapping_contexts_and_respect_user_config(
    untuned_spark,
):
    spark = untuned_spark
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    configured_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        with session_defaults(spark, {unset_key: "5", configured_key: "99"}):
            stack.enter_context(session_defaults(spark, {unset_key: "5"}))
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "5"
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_export_is_atomic_and_archives_replaced_version(spark, exports):
    exports.publish("t", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        exports.publish(
            "t", spark.range(1).selectExpr("int(raise_error('made-up failure'))")
        )
    assert collect_sorted_rows(
        exports.publish("t", exports.read("t").filter("id = 1"))
    ) == [(1,)]
    assert spark.read.parquet(f"{exports.root}/_replaced/t-*").count() == 2


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="absent"):
        store.read("absent")


def test_store_tables_are_queryable_with_sql(spark, store):
    store.publish("numbers", spark.range(5))
    total_df = query_store(
        store, "SELECT sum(id) FROM numbers WHERE id > :least", {"least": 2}
    )
    assert collect_sorted_rows(total_df) == [(7,)]


def test_catalog_table_data_survives_schema_evolution_and_drop(spark, tmp_path):
    table = "landing.numbers"
    initial_ddl = "id bigint"
    evolved_ddl = "id bigint, note string"
    ensure_table(spark, table, StructType.fromDDL(initial_ddl), tmp_path)
    append_table(spark.range(1), table)
    ensure_table(spark, table, StructType.fromDDL(evolved_ddl), tmp_path)
    append_table(spark.sql("SELECT 'new' AS note, 7 AS id"), table)
    assert collect_sorted_rows(spark.table(table)) == [(0, None), (7, "new")]
    drop_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(urlparse(file).path.startswith(urlparse(root).path) for file in files)
