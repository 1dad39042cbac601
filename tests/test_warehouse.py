"""Tests for warehouse commits, partial rewrites, catalog registration and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from markbook.analytics.standard_reports import VIEWS
from markbook.schemas import STAR_SCHEMA
from markbook.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from markbook.session import run_concurrently
from markbook.sources.files import Folder
from markbook.sources.tables import table_path
from markbook.warehouse.manifest import ConcurrentUpdateError
from markbook.warehouse.store import Warehouse
from markbook.warehouse.views import publish_views, query_view
from tests.support.rows import (
    fact,
    populate_warehouse,
    create_df,
    table,
    values,
    write_tables,
)


def grade_ids(source):
    return sorted(values(source.table("fact_grades"), "grade_id"))


def fact_folders(warehouse):
    return warehouse.snapshot().folders("fact_grades")


def test_failed_update_rolls_back_rows_and_marks(spark, warehouse):
    with pytest.raises(OSError, match="disk full"), warehouse.update() as update:
        update.append("fact_grades", table(spark, "fact_grades", [fact(1)]))
        update.marks["done"] = True
        assert (grade_ids(update), grade_ids(warehouse)) == ([1], [])
        raise OSError("disk full")
    assert (grade_ids(warehouse), warehouse.snapshot().marks) == ([], {})


def test_concurrent_update_rejects_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as stale_update:
        stale_update.append("fact_grades", table(spark, "fact_grades", [fact(1)]))
        populate_warehouse(warehouse, fact_grades=[fact(2)])
    assert grade_ids(warehouse) == [2]


def test_replacing_table_from_itself_preserves_snapshot_isolation(warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1), fact(2)])
    old_snapshot = warehouse.snapshot()
    with warehouse.update() as update:
        update.replace(
            "fact_grades", update.table("fact_grades").filter("grade_id = 2")
        )
    assert (grade_ids(old_snapshot), grade_ids(warehouse)) == ([1, 2], [2])
    with pytest.raises(ValueError, match="rewritten"):
        warehouse.snapshot().appended_since(old_snapshot, "fact_grades")


@pytest.mark.parametrize(("changed_id", "kept_folder"), [(1, 1), (3, 0)])
def test_patch_rewrites_only_affected_folder(
    spark, warehouse, tmp_path, changed_id, kept_folder
):
    source_path = table_path(
        write_tables(tmp_path / "100% data", fact_grades=[fact(1), fact(2)]),
        "fact_grades",
    )
    source_bytes = Path(source_path).read_bytes()
    with warehouse.update() as update:
        update.clone("fact_grades", [source_path])
    populate_warehouse(warehouse, fact_grades=[fact(3), fact(4)])
    folders_before = fact_folders(warehouse)

    with warehouse.update() as update:
        changes_df = create_df(
            spark,
            [(changed_id, "final"), (9, "final")],
            grade_id="bigint",
            exam_type="string",
        )
        update.patch("fact_grades", changes_df, "grade_id")

    exam_type_by_id = dict(
        values(warehouse.table("fact_grades"), "grade_id", "exam_type")
    )
    assert exam_type_by_id == {
        1: "quiz",
        2: "quiz",
        3: "quiz",
        4: "quiz",
        changed_id: "final",
    }
    assert set(folders_before) & set(fact_folders(warehouse)) == {
        folders_before[kept_folder]
    }
    assert Path(source_path).read_bytes() == source_bytes


def test_patch_rewrites_only_files_with_matching_keys(spark, warehouse):
    facts_df = table(spark, "fact_grades", map(fact, range(40)))
    with warehouse.update() as update:
        update.append("fact_grades", facts_df.repartitionByRange(4, "grade_id"))
    for changed_id, unchanged_count in ((99, 4), (15, 3), (35, 3)):
        files_before = warehouse.snapshot().files("fact_grades")
        with warehouse.update() as update:
            changes_df = create_df(
                spark, [(changed_id, "final")], grade_id="bigint", exam_type="string"
            )
            update.patch("fact_grades", changes_df, "grade_id")
        assert (
            len(files_before.keys() & warehouse.snapshot().files("fact_grades").keys())
            == unchanged_count
        )
    assert sorted(
        values(warehouse.table("fact_grades").filter("exam_type = 'final'"), "grade_id")
    ) == [15, 35]
    assert (grade_ids(warehouse), len(warehouse.superseded_files())) == (
        list(range(40)),
        2,
    )


def test_patch_preserves_partition_column_values(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "by-course")
    table(spark, "fact_grades", [fact(1), fact(2, course_sk=2)]).write.partitionBy(
        "course_sk"
    ).parquet(source_path)
    with warehouse.update() as update:
        update.clone("fact_grades", [source_path])
        update.patch(
            "fact_grades",
            create_df(spark, [(2, "final")], grade_id="bigint", exam_type="string"),
            "grade_id",
        )
    assert sorted(values(warehouse.table("fact_grades"), "course_sk", "exam_type")) == [
        (1, "quiz"),
        (2, "final"),
    ]


def test_compaction_is_idempotent_and_only_current_run_files_are_retired(
    spark, warehouse, tmp_path
):
    source_path = table_path(
        write_tables(tmp_path, fact_grades=[fact(1)]), "fact_grades"
    )
    with warehouse.update() as update:
        update.clone("fact_grades", [source_path])
    populate_warehouse(Warehouse(spark, warehouse.root.location), fact_grades=[fact(2)])
    populate_warehouse(warehouse, fact_grades=[fact(3)])
    for expected_row_count in (3, 0):
        with warehouse.update() as update:
            assert update.compact("fact_grades") == expected_row_count
    superseded = warehouse.superseded_files()
    retired = warehouse.retire()
    assert (len(superseded), len(retired)) == (2, 1)
    assert sorted(warehouse.superseded_files() + retired) == superseded
    assert (grade_ids(warehouse), Path(source_path).exists()) == ([1, 2, 3], True)


def test_compaction_writes_sorted_non_overlapping_files_from_small_sort_runs(
    warehouse, monkeypatch
):
    for offset in range(6):
        populate_warehouse(
            warehouse,
            fact_grades=[fact(grade_id) for grade_id in range(599 - offset, -1, -6)],
        )
    run_sizes = []

    def materialize_spy(runs, label):
        materialized_df = materialize(runs, label)
        run_sizes.extend(
            values(materialized_df.groupBy("_metadata.file_path").count(), "count")
        )
        return materialized_df

    monkeypatch.setattr("markbook.operators.sorting.ROWS_PER_TASK", 50)
    monkeypatch.setattr("markbook.operators.sorting.materialize", materialize_spy)
    with warehouse.update() as update:
        assert (
            update.compact(
                "fact_grades", sum(update.files("fact_grades").values()) // 2 + 1
            )
            == 600
        )
    low_ids, high_ids = sorted(
        pq.read_table(file)["grade_id"].to_pylist()
        for file in update.files("fact_grades")
    )
    assert low_ids + high_ids == list(range(600))
    assert len(run_sizes) == 12 and max(run_sizes) < 100


def test_many_small_commits_avoid_directory_listing_and_long_table_locations(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.register("school")
    for grade_id in range(200):
        folder = write_tables(
            tmp_path / f"{grade_id:032}", fact_grades=[fact(grade_id)]
        )
        with warehouse.update() as update:
            update.manifest.namespace = "school" if grade_id % 50 == 49 else None
            update.manifest.tables["fact_grades"].folders.append(
                Folder(spark, folder).location
            )
    parts = [entry.name for entry in spark.catalog.listTables("school_staging")]
    metadata = [
        dict(
            values(
                spark.sql(f"DESCRIBE EXTENDED school_staging.{part}").drop("comment")
            )
        )
        for part in parts
    ]
    assert (
        0 < max(len(table_metadata["Location"]) for table_metadata in metadata) < 2_500
    )
    assert sorted(values(spark.table("school.fact_grades"), "grade_id")) == list(
        range(200)
    )

    with monkeypatch.context() as patcher:
        exists, exists_calls = Folder.exists, []
        patcher.delattr(Folder, "last_match")
        patcher.setattr(
            Folder,
            "exists",
            lambda folder, name: exists_calls.append(name) or exists(folder, name),
        )
        assert len(fact_folders(warehouse)) == 200
    assert len(exists_calls) <= 16

    with warehouse.update() as update:
        update.compact("fact_grades")
    assert (
        spark.table("school.fact_grades").count(),
        spark.catalog.listTables("school_staging"),
    ) == (200, [])


def test_drop_rows_preserves_unaffected_folders(warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    populate_warehouse(warehouse, fact_grades=[fact(2), fact(3)])
    first_folder = fact_folders(warehouse)[0]
    with warehouse.update() as update:
        update.drop_rows("fact_grades", F.col("grade_id") >= 3)
    assert (grade_ids(warehouse), fact_folders(warehouse)[0]) == ([1, 2], first_folder)


def test_published_views_reflect_later_commits(spark, warehouse):
    catalog = warehouse.register("school")
    for _ in range(2):
        publish_views(catalog)
    assert {entry.name for entry in spark.catalog.listTables("school")} >= {
        *STAR_SCHEMA,
        *VIEWS,
    }
    for exam_count in (1, 2, 3):
        populate_warehouse(warehouse, fact_grades=[fact(exam_count)])
        assert values(
            spark.sql("SELECT exam_count FROM school.v_grade_trend_by_month")
        ) == [exam_count]
    with pytest.raises(LookupError, match="no report"):
        query_view(catalog, "v_top_students; DROP TABLE school.fact_grades")


def test_reset_creates_empty_tables_with_declared_schemas(spark, warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    warehouse.register("school")
    with warehouse.update() as update:
        update.create("leftover", {"note": "string"}, staging=True)
    for _ in range(2):
        warehouse.reset()
        assert {
            name: dict(spark.table(f"school.{name}").dtypes) for name in STAR_SCHEMA
        } == STAR_SCHEMA
        assert spark.table("school.fact_grades").isEmpty()
        assert not spark.catalog.tableExists("school_staging.leftover")


def test_reset_rejects_namespace_owned_by_another_warehouse(spark, warehouse, tmp_path):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    warehouse.register("school")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other")).reset("school")
    assert spark.table("school.fact_grades").count() == 1


def test_temporary_scratch_deletes_only_files_created_in_context(spark):
    existing_file = materialize(spark.range(1), "kept").inputFiles()[0]
    with temporary_scratch(spark):
        [temp_file] = run_concurrently(
            spark, [lambda: materialize(spark.range(1), "made").inputFiles()[0]]
        )
        assert Folder(spark, temp_file).exists()
    assert spark.conf.get(CHECKPOINT_SETTING) in temp_file
    assert (
        Folder(spark, existing_file).exists(),
        Folder(spark, temp_file).exists(),
    ) == (True, False)


def test_new_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(stub_session, "anything")
