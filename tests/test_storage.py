import random
import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from musicmart.operators.frames import create_local_df
from musicmart.operators.selection import latest_per_key
from musicmart.storage import scratch as scratch_module
from musicmart.storage.compaction import compact_tables
from musicmart.storage.location import Location
from musicmart.storage.scratch import (
    ScratchTables,
    reduce_output_partitions,
    get_shared_folder,
)
from musicmart.storage.table import CSV, KeyedTable, Table
from tests.builders import day
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_at

SCHEMA = "key string, value int"


@pytest.fixture
def place(spark, out):
    return Location(spark, out)


def list_data_files(folder):
    return set(Path(folder).glob("*=*/*.parquet"))


def test_missing_table_reads_as_empty(place):
    table = Table(place, SCHEMA, numbered=True)
    assert not table.exists()
    assert table.read().count() == 0
    table.create_if_missing()
    assert table.exists()
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("key", "string"),
        ("value", "int"),
    ]


def test_writes_to_unmanaged_folder_are_rejected(spark, place):
    unrelated_file = Path(place.uri) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    table = Table(place, SCHEMA)
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    for write in (table.replace, table.append, table.replace_partitions):
        with pytest.raises(FileExistsError):
            write(df)
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_table_is_treated_as_missing_after_interrupted_replace(spark, place):
    table = Table(place, SCHEMA)
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    table.replace(df)
    with stopped_at(Table, "_write"):
        table.replace(df)
    assert not table.exists()
    table.append(df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_csv_round_trip_preserves_special_characters(spark, place):
    rng, tokens = random.Random(1), [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "🔥",
        "#",
        "\x00",
        "\ufeff",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 5))) or None for _ in "abc")
        for _ in range(2000)
    ]
    table = Table(place, "a string, b string, c string", file_format=CSV)
    table.replace(create_local_df(spark, rows, table.schema))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows)


def test_replace_partitions_preserves_other_partitions(spark, place):
    table = Table(place, "value int, run_date date", partition_by="run_date")
    table.replace_partitions(
        create_local_df(spark, [(1, day(1)), (2, day(2)), (3, day(2))], table.schema)
    )
    table.replace_partitions(create_local_df(spark, [(4, day(2))], table.schema))
    assert collect_sorted_rows(table.read()) == [(1, day(1)), (4, day(2))]
    assert collect_sorted_rows(table.read([day(2)])) == [(4, day(2))]
    assert collect_sorted_rows(table.read([])) == []


def test_ids_continue_on_append_and_reset_on_replace(spark, place):
    table = Table(place, SCHEMA, sort_by=["key"], numbered=True)
    table.append(create_local_df(spark, [("b", 1), ("a", 1)], SCHEMA))
    table.append(create_local_df(spark, [("c", 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]
    table.replace(create_local_df(spark, [("d", 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "d", 1)]


def test_compaction_rewrites_only_buckets_with_changed_keys(spark, place):
    KeyedTable(place, SCHEMA, ["key"], buckets=6).replace(
        create_local_df(spark, [(f"k{n}", 1) for n in range(60)], SCHEMA)
    )
    files_before = list_data_files(place.uri)
    table = KeyedTable(place, SCHEMA, ["key"], buckets=99)
    changes = create_local_df(spark, [("k7", 3), ("k7", 2)], SCHEMA)
    table.upsert(changes, lambda df: latest_per_key(df, ["key"], ["value"]))
    table.compact()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        (f"k{n}", 3 if n == 7 else 1) for n in range(60)
    )
    assert (len(files_before), len(files_before & list_data_files(place.uri))) == (6, 5)


def test_upsert_across_all_buckets_writes_only_changed_rows(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"], buckets=6)
    table.replace(create_local_df(spark, [(f"k{n}", 1) for n in range(6_000)], SCHEMA))
    files_before = list_data_files(place.uri)
    changes = create_local_df(spark, [(f"k{n}", 2) for n in range(60)], SCHEMA)
    assert len(table.partitions_of(changes)) == 6
    table.upsert(changes, lambda df: latest_per_key(df, ["key"], ["value"]))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        (f"k{n}", 2 if n < 60 else 1) for n in range(6_000)
    )
    assert list_data_files(place.uri) == files_before
    new_files = set(Path(place.uri).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2 * 60


@pytest.mark.parametrize(
    "options",
    [{}, {"file_format": CSV}, {"sort_by": ["key"]}],
    ids=["hashed", "csv", "sorted"],
)
def test_changes_apply_in_order_before_and_after_compaction(spark, place, options):
    def make_df(*pairs):
        return create_local_df(spark, pairs, SCHEMA)

    table = KeyedTable(place / "live/example", SCHEMA, ["key"], **options)
    table.replace(make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.replace_keys(make_df(("a", 0), ("b", 0)), make_df(("a", 3)))
    table.append(make_df(("a", 4), ("b", None), ("c", 4)))
    table.replace_keys(make_df(("a", 0)), make_df(("a", 5), ("a", 5)))
    table.replace_keys(make_df(), make_df())
    expected = [("a", 5), ("a", 5), ("b", None), ("c", 1), ("c", 4)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(compact_tables(spark, place.uri)) == [
        ("live/example", 3)
    ]
    assert (collect_sorted_rows(table.read()), table.batches) == (expected, 0)
    table.replace_keys(make_df(("c", 0)), make_df())
    assert collect_sorted_rows(table.read()) == expected[:3]


def test_upsert_into_empty_table_writes_directly_to_buckets(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"])
    for changes in ([], [("a", 1)]):
        table.upsert(
            create_local_df(spark, changes, SCHEMA),
            lambda df: latest_per_key(df, ["key"], ["value"]),
        )
    assert (collect_sorted_rows(table.read()), table.batches) == ([("a", 1)], 0)


def test_uncommitted_batch_is_ignored(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"])
    initial_df, committed_df, uncommitted_df = (
        create_local_df(spark, [("a", value)], SCHEMA) for value in (1, 2, 3)
    )
    table.replace(initial_df)
    table.replace_keys(committed_df, committed_df)
    with stopped_at(Location, "write_json"):
        table.replace_keys(uncommitted_df, uncommitted_df)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_deleting_last_key_empties_bucket(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"])
    df = create_local_df(spark, [("a", 1), ("a", 2)], SCHEMA)
    table.replace(df)
    table.replace_keys(df, df.limit(0))
    assert collect_sorted_rows(table.read()) == []
    table.compact()
    assert collect_sorted_rows(table.read()) == []


def test_replace_unless_newer_skips_stale_versions(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"])
    table.replace(create_local_df(spark, [("a", 5), ("b", 5), ("c", 5)], SCHEMA))
    changes = create_local_df(spark, [("a", 4), ("b", 5), ("c", 6), ("d", 1)], SCHEMA)
    written_df = table.replace_unless_newer(changes, ["value"])
    assert collect_sorted_rows(written_df) == [("b", 5), ("c", 6), ("d", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 5), ("c", 6), ("d", 1)]


def test_interrupted_bucket_swap_loses_no_data(spark, place):
    table = KeyedTable(place, SCHEMA, ["key"], buckets=1)
    table.replace(create_local_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    update_df = create_local_df(spark, [("b", 2)], SCHEMA)
    insert_df = create_local_df(spark, [("c", 3)], SCHEMA)
    table.replace_keys(update_df, update_df)
    with stopped_at(Table, "_write"):
        table.compact()
    # Simulate a failure after Spark deletes the old bucket but before it moves the new one in.
    shutil.rmtree(Path(place.uri) / "bucket=0")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    table.replace_keys(insert_df, insert_df)
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(place.uri).drop("bucket")) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_scratch_tables_are_removed_after_use(spark):
    with ScratchTables(spark) as scratch:
        saved_file = Location(spark, scratch.save(spark.range(3)).inputFiles()[0])
        assert saved_file.exists()
    assert not saved_file.exists()
    assert get_shared_folder(spark).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


@pytest.mark.parametrize("tasks_per_core, files_per_core", [(1, 3), (10, 1), (64, 2)])
def test_output_partition_count_scales_with_shuffle_parallelism(
    spark, monkeypatch, tasks_per_core, files_per_core
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(scratch_module, "parallelism", lambda _: tasks_per_core * cores)
    df = spark.range(1_000, numPartitions=3 * cores)
    rows = collect_sorted_rows(
        reduce_output_partitions(df).selectExpr("id", "spark_partition_id()")
    )
    assert [row_id for row_id, _ in rows] == list(range(1_000))
    assert len({partition_id for _, partition_id in rows}) == files_per_core * cores
