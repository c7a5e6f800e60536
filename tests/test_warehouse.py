from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebook.operators.lineage import checkpoint, scratch_path, get_checkpoint_dir
from duebook.operators.small import collect_bounded
from duebook.operators.validation import (
    DataQualityError,
    require_foreign_key,
    require_one_to_one,
    require_unique,
)
from duebook.sources import upsert
from duebook.sources.upsert import KeyedTable
from duebook.sources.warehouse import Batch, TableSpec, Warehouse
from tests.helpers import get_physical_plan, settings, collect_sorted_tuples

COUNTS = TableSpec("counts", "id bigint, n bigint")
PARENTS = TableSpec("parents", COUNTS.schema, bucket_key="id")
CHILDREN = TableSpec("children", COUNTS.schema, bucket_key="id", joined_to=PARENTS)


def create_unit_counts_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).selectExpr("id", "1L AS n")


def create_counter_table(warehouse, spec=COUNTS):
    return KeyedTable(
        warehouse.table(spec),
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )


def test_drafts_are_invisible_until_published_and_reads_are_snapshot_isolated(
    spark, warehouse
):
    table = warehouse.table(COUNTS)
    assert not table.exists() and table.read().count() == 0
    first_version_df = table.replace(create_unit_counts_df(spark, 1))
    draft = table.draft(create_unit_counts_df(spark, 3))
    assert table.read().count() == 1
    draft.publish()
    assert Warehouse(spark, warehouse.root).table(COUNTS).read().count() == 3
    assert first_version_df.count() == 1
    assert table.empty_draft().publish_unless_empty().count() == 3


def test_merge_is_idempotent_per_batch(spark, warehouse):
    keyed_table = create_counter_table(warehouse)
    for batch in (Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("b", 0)):
        keyed_table.merge(create_unit_counts_df(spark, 1), batch)
    assert collect_sorted_tuples(keyed_table.read()) == [(0, 3)]


def test_journal_returns_latest_entry(warehouse):
    journal = warehouse.journal("events")
    for number in range(10):
        journal.add({"number": number})
        assert journal.latest() == {"number": number}


@pytest.mark.parametrize("base_rows", [3, 200_000])
def test_compaction_preserves_keyed_table_contents(
    spark, warehouse, monkeypatch, base_rows
):
    monkeypatch.setattr(upsert, "MAX_CHANGE_PARTS", 2)
    keyed_table = create_counter_table(warehouse)
    keyed_table.table.replace(create_unit_counts_df(spark, base_rows))
    (base_part,), expected = keyed_table.table.parts(), Counter(range(3))
    for step in range(4):
        keyed_table.merge(create_unit_counts_df(spark, -step, 2))
        expected.update(range(-step, 2))
        assert collect_sorted_tuples(keyed_table.read().filter("id < 3")) == sorted(
            expected.items()
        )
    assert keyed_table.read().count() == base_rows + 3
    assert collect_sorted_tuples(
        keyed_table.read(keyed_table.stage(create_unit_counts_df(spark, 1))).filter(
            "id = 0"
        )
    ) == [(0, 6)]
    assert len(keyed_table.table.parts()) <= 3
    assert (base_part in keyed_table.table.parts()) == (
        base_rows > 3
    ), "a large table is not rewritten for small changes"


def test_bucketed_tables_written_with_different_settings_join_without_shuffle(
    spark, tmp_path
):
    root = str(tmp_path / "it's 100% new")
    tables_before = spark.catalog.listTables()
    for spec, num_partitions, num_rows in ((PARENTS, "5", 100), (CHILDREN, "3", 2)):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            Warehouse(spark, root).table(spec).replace(
                create_unit_counts_df(spark, num_rows)
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parents_df, children_df = (
            Warehouse(spark, root).table(spec).read() for spec in (PARENTS, CHILDREN)
        )
        joined_df = parents_df.join(children_df, "id", "left")
        assert collect_sorted_tuples(joined_df) == [
            (key, 1, 1 if key < 2 else None) for key in range(100)
        ]
    assert "Exchange" not in get_physical_plan(joined_df)
    assert (
        len(parents_df.inputFiles()) == 5
        and spark.catalog.listTables() == tables_before
    )


def test_union_of_bucketed_tables_aggregates_correctly(spark, warehouse):
    parents_df, children_df = (
        warehouse.table(spec).replace(create_unit_counts_df(spark, 20))
        for spec in (PARENTS, CHILDREN)
    )
    assert collect_sorted_tuples(
        parents_df.union(children_df).groupBy("id").count()
    ) == [(key, 2) for key in range(20)]


def test_changes_are_not_bucketed_until_table_is_rewritten(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_CHANGE_PARTS", 1)
    keyed_table = create_counter_table(warehouse, PARENTS)
    keyed_table.table.empty_draft().publish()
    assert keyed_table.read().count() == 0
    keyed_table.merge(create_unit_counts_df(spark, 50))
    assert (
        len(keyed_table.table.read_parts(keyed_table.table.parts()[1:]).inputFiles())
        == 1
    )
    keyed_table.merge(create_unit_counts_df(spark, 50))
    assert collect_sorted_tuples(keyed_table.read()) == [(key, 2) for key in range(50)]
    assert "Exchange" not in get_physical_plan(keyed_table.read().groupBy("id").count())


def test_key_constraint_violations_raise(spark):
    parents_df = spark.range(3)
    require_one_to_one(spark.range(3), parents_df, "id", "rows")
    for invalid_df in (
        spark.range(2),
        spark.range(4),
        parents_df.union(spark.range(1)),
        parents_df.replace(1, 0),
    ):
        with pytest.raises(DataQualityError):
            require_one_to_one(invalid_df, parents_df, "id", "rows")
    with pytest.raises(DataQualityError, match="repeats a key"):
        require_unique(parents_df.union(parents_df), ["id"], "rows")
    with pytest.raises(DataQualityError, match="unknown id"):
        require_foreign_key(spark.range(4), parents_df, "id", "rows")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "settings")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - paths_before
        and checkpointed_df.count() == 3
    )
    assert scratch_path(spark, "x").startswith(checkpoint_dir)


def test_local_session_defaults_to_temporary_checkpoint_dir():
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    assert [
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == recorded_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
