"""Tests for output tables, delimited file I/O and the shared scratch directory."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfworth.sources.dataset import RetailData
from shelfworth.sources.delimited import read_delimited, scan_delimited, write_delimited
from shelfworth.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_scratch_root,
    working_folder,
)
from shelfworth.sources.tables import TableLayout, Table
from tests.tables import to_multiset

LAYOUT = TableLayout(
    {"key": "int", "value": "string", "part": "string"}, partition_by=["part"]
)
EXISTING_ROWS = [
    (1, "old", "01"),
    (2, "old", "01"),
    (3, "old", "1"),
    (4, "old", "a/b='c' "),
    (5, "old", ""),
]
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key int, value string, part string")


@pytest.fixture
def table(spark, database) -> Table:
    seeded_table = Table.open(spark, f"{database}.rows", LAYOUT)
    seeded_table.append(make_df(spark, EXISTING_ROWS))
    return seeded_table


def test_partition_values_round_trip(table):
    assert to_multiset(table.read()) == Counter(EXISTING_ROWS)


def test_replace_partitions_preserves_other_partitions_and_session_config(spark, table):
    original_mode = spark.conf.get(OVERWRITE_MODE)
    table.replace_partitions(make_df(spark, [(9, "new", "01")]))
    assert to_multiset(table.read()) == Counter([(9, "new", "01"), *EXISTING_ROWS[2:]])
    assert spark.conf.get(OVERWRITE_MODE) == original_mode


def test_upsert_updates_and_inserts_by_key(spark, table):
    updates = [(1, "new", "01"), (5, "new", ""), (6, "new", "02")]
    table.upsert(make_df(spark, updates), ["key"])
    assert to_multiset(table.read()) == Counter(updates + EXISTING_ROWS[1:4])


def test_rewrite_only_modifies_specified_partitions(spark, table):
    updates_df = make_df(spark, [(1, "new", "01"), (3, "new", "1")])
    table.rewrite({("01",)}, updates_df.select("key"), updates_df)
    assert to_multiset(table.read()) == Counter([(1, "new", "01"), *EXISTING_ROWS[1:]])


def test_open_recovers_interrupted_rewrite(spark, table, monkeypatch):
    def truncate_partition_and_fail(self, df):
        self.empty_partition(("01",))
        raise InterruptedError

    group_keys_df = make_df(spark, [EXISTING_ROWS[0], EXISTING_ROWS[3]]).select(
        "key", "part"
    )
    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(Table, "replace_partitions", truncate_partition_and_fail)
        table.replace_groups(group_keys_df, make_df(spark, [(1, "new", "01")]))

    reopened = Table.open(spark, table.name, LAYOUT)
    assert to_multiset(reopened.read()) == Counter(
        [(1, "new", "01"), EXISTING_ROWS[1], EXISTING_ROWS[2], EXISTING_ROWS[4]]
    )


def test_interrupted_rewrite_is_recovered_only_by_original_writer(
    spark, table, monkeypatch
):
    def fail_write(self, df):
        raise InterruptedError

    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(Table, "replace_partitions", fail_write)
        Table.open(spark, table.name, LAYOUT, writer="01").upsert(
            make_df(spark, [(1, "new", "01")]), ["key"]
        )

    assert to_multiset(
        Table.open(spark, table.name, LAYOUT, writer="1").read()
    ) == Counter(EXISTING_ROWS)
    assert to_multiset(Table.inspect(spark, table.name, LAYOUT).read()) == Counter(
        EXISTING_ROWS
    )
    assert to_multiset(
        Table.open(spark, table.name, LAYOUT, writer="01").read()
    ) == Counter([(1, "new", "01"), *EXISTING_ROWS[1:]])


def test_drop_partitions_removes_their_rows(table):
    table.drop_partitions({("01",), ("a/b='c' ",)})
    assert to_multiset(table.read()) == Counter([EXISTING_ROWS[2], EXISTING_ROWS[4]])


def test_write_to_existing_table_resolves_columns_by_name(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.own (value STRING, key INT, part STRING) USING orc PARTITIONED BY (part)"
    )
    table = Table.open(spark, f"{database}.own", LAYOUT)
    table.replace_partitions(make_df(spark, EXISTING_ROWS))
    assert to_multiset(table.read()) == Counter(EXISTING_ROWS)


def test_open_rejects_mismatched_partitioning(spark, database):
    make_df(spark, EXISTING_ROWS).write.saveAsTable(f"{database}.flat")
    with pytest.raises(ValueError, match="partitioned by"):
        Table.open(spark, f"{database}.flat", LAYOUT)


def test_open_registers_existing_files_of_table_missing_from_catalog(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert to_multiset(Table.open(spark, table.name, LAYOUT).read()) == Counter(
        EXISTING_ROWS
    )


def test_delimited_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic edge-case values.
    texts = [
        "007",
        " padded ",
        "a|b",
        '"',
        'say "a"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "#",
        "ñ€",
        "null",
        "x|" * 9999,
    ]
    df = spark.createDataFrame(
        [(text, text) for text in [*texts, "", None]], "first string, last string"
    )
    write_delimited(df, str(tmp_path / "out"), rows_per_file=2)
    expected = Counter((text, text) for text in [*texts, None, None])
    assert (
        to_multiset(read_delimited(spark, str(tmp_path / "out"), df.schema)) == expected
    )


def test_read_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("last|first\na|b\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delimited(spark, str(tmp_path), "first string, last string").collect()


def test_scan_delimited_uses_header_names_and_infers_types_across_files(
    spark, tmp_path
):
    (tmp_path / "one.dat").write_text("id|day|amount|name\n1|2024-01-31|2|a\n")
    (tmp_path / "two.dat").write_text("id|day|amount|name\n2||2.5|\n")
    df = scan_delimited(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "int"),
        ("day", "date"),
        ("amount", "double"),
        ("name", "string"),
    ]
    assert sorted(df.collect()) == [
        (1, date(2024, 1, 31), 2.0, "a"),
        (2, None, 2.5, None),
    ]


def test_working_folder_is_created_under_scratch_root_and_deleted_on_exit(spark):
    with working_folder(spark) as work_dir:
        assert materialize(spark.range(3), work_dir).count() == 3
    assert Path(work_dir).parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    assert not Path(work_dir).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))


def test_from_catalog_rejects_unknown_input(spark):
    with pytest.raises(ValueError, match="unknown input"):
        RetailData.from_catalog(spark, articles="erp.items")
