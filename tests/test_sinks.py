from __future__ import annotations

import csv
import itertools
import random
import re
import shutil
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, get_physical_plan
from tillboard import SchemaError
from tillboard.files import matching_names
from tillboard.sinks import (
    AppendTable,
    CsvExport,
    DailyTable,
    RollingTable,
    RollingTally,
    SnapshotTable,
    UpsertTable,
)
from tillboard.sinks.catalog import append_to_table, register_snapshot

SCHEMA = {"day": "date", "text": "string", "number": "bigint"}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))
OLD_ROWS = [(MONDAY, "old", 1), (TUESDAY, None, 2), (TUESDAY, None, 2)]
NEW_ROWS = [(TUESDAY, "new", 3), (WEDNESDAY, "", None)]


@pytest.fixture
def rows_of(spark):
    return lambda rows: create_df(spark, rows, **SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises on its last row, after earlier rows reach the writer."""
    number = F.when(F.col("id") < 999, F.col("id")).otherwise(
        F.raise_error("made to fail")
    )
    return spark.range(1000, numPartitions=2).select(
        F.lit(MONDAY).alias("day"), F.lit("bad").alias("text"), number.alias("number")
    )


def assert_not_read(folders, df):
    assert not [
        file for file in df.inputFiles() for folder in folders if folder in file
    ]


@pytest.mark.parametrize("partition_by", [None, "day"])
@pytest.mark.parametrize("kind", [SnapshotTable, CsvExport])
def test_publish_overwrites_even_with_empty_input(
    spark, tmp_path, rows_of, kind, partition_by
):
    table = kind(spark, tmp_path / "with space", SCHEMA, partition_by)
    assert row_multiset(table.read()) == row_multiset([])
    for rows in (OLD_ROWS, NEW_ROWS, []):
        table.publish(rows_of(rows).select("number", "text", "day"))
        assert table.read().dtypes == list(SCHEMA.items())
        assert row_multiset(table.read()) == row_multiset(rows)
    assert len(table.superseded()) == 2 and table.location() not in table.superseded()


def test_failed_publish_is_not_visible_and_needs_no_cleanup(
    spark, tmp_path, rows_of, failing_rows
):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.publish(rows_of(OLD_ROWS))
    old_snapshot_df = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.publish(failing_rows)
    assert row_multiset(table.read()) == row_multiset(OLD_ROWS)
    table.publish(rows_of(NEW_ROWS))
    assert row_multiset(table.read()) == row_multiset(NEW_ROWS)
    assert row_multiset(old_snapshot_df) == row_multiset(OLD_ROWS)


def test_publish_rejects_column_type_mismatch(spark, tmp_path, rows_of):
    mistyped_df = rows_of(OLD_ROWS).withColumn("number", F.lit("1"))
    with pytest.raises(SchemaError, match="number should be bigint but is string"):
        SnapshotTable(spark, tmp_path, SCHEMA).publish(mistyped_df)


def test_csv_round_trips_special_characters_in_spark_and_python(
    spark, tmp_path, rows_of
):
    # Generate every short combination of characters that commonly break CSV parsers.
    special_chars = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "0",
        "𠮷",
    ]
    combinations = (
        "".join(chars)
        for size in range(4)
        for chars in itertools.product(special_chars, repeat=size)
    )
    texts = [None, "null", "\\N", "long" * 50_000, *combinations]
    rows = [
        (MONDAY if number < 9 else TUESDAY, text, number)
        for number, text in enumerate(texts)
    ]
    export = CsvExport(spark, tmp_path, SCHEMA, partition_by="day")
    export.publish(rows_of(rows))
    assert row_multiset(export.read()) == row_multiset(rows)

    parsed_rows = []
    for file in tmp_path.glob(f"*/day={TUESDAY}/*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            parsed_rows += [
                (record["text"], int(record["number"]))
                for record in csv.DictReader(lines)
            ]
    assert row_multiset(parsed_rows) == row_multiset(row[1:] for row in rows[9:])


def test_daily_load_overwrites_only_covered_partitions(
    spark, tmp_path, rows_of, failing_rows
):
    table = DailyTable(spark, tmp_path / "days", SCHEMA, "day")
    table.replace_days(rows_of(OLD_ROWS))
    table.replace_days(rows_of(NEW_ROWS))
    assert row_multiset(table.read()) == row_multiset(OLD_ROWS[:1] + NEW_ROWS)
    with pytest.raises(Exception, match="made to fail"):
        table.replace_days(failing_rows)
    table.replace_days(rows_of(NEW_ROWS[1:]), covered=[TUESDAY, WEDNESDAY])
    assert row_multiset(table.read()) == row_multiset(OLD_ROWS[:1] + NEW_ROWS[1:])
    assert len(table.superseded()) == 3
    assert_not_read(table.superseded(), table.read())
    monday_df = table.read().filter(F.col("day") == MONDAY)
    assert re.search(r"PartitionFilters: .* = 2024-01-15", get_physical_plan(monday_df))


def test_batch_retry_replaces_previous_attempt(spark, tmp_path, rows_of):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(rows_of(OLD_ROWS), 0)
    for attempt in range(12):
        table.append(rows_of([(MONDAY, "again", attempt)]), 1)
        assert row_multiset(table.read()) == row_multiset(
            [*OLD_ROWS, (MONDAY, "again", attempt)]
        )
    assert row_multiset(table.read(before=1)) == row_multiset(OLD_ROWS)


@pytest.mark.parametrize(
    ("kind", "oldest_rerun"),
    [(partial(UpsertTable, fold_every=3), 5), (partial(RollingTable, parts=3), 7)],
    ids=["folding", "rolling"],
)
def test_upserts_and_deletes_match_model_across_compactions(
    spark, tmp_path, kind, oldest_rerun
):
    table = kind(spark, tmp_path, {"key": "string", "value": "int"}, ["key"])
    rng, model, states = random.Random(0), {}, []
    for batch_id in range(8):
        keys = rng.sample([None, "", *"abcdef"], 4)
        changes = [(key, batch_id, rng.random() < 0.3) for key in keys]
        for _ in range(2 if batch_id in (2, 3) else 1):
            table.upsert(
                create_df(spark, changes, key="string", value="int", deleted="boolean"),
                batch_id,
            )
        model |= {key: None if deleted else value for key, value, deleted in changes}
        states.append(
            [(key, value) for key, value in model.items() if value is not None]
        )
    assert row_multiset(table.read()) == row_multiset(states[-1])
    for batch_id, state in enumerate(states):
        assert row_multiset(table.read(before=batch_id + 1)) == row_multiset(state)
    assert table.superseded()
    assert_not_read(
        table.superseded(), table.read().union(table.read(before=oldest_rerun))
    )
    filtered_df = table.read(keys=create_df(spark, [(None,), ("a",)], key="string"))
    assert row_multiset(filtered_df) == row_multiset(
        row for row in states[-1] if row[0] in (None, "a")
    )


def test_upsert_cost_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    table = RollingTable(spark, tmp_path, {"id": "bigint"}, ["id"], parts=4)
    listings = []

    def spy_matching_names(*args):
        listings.append(matching_names(*args))
        return listings[-1]

    def measure_cost(batch_id):
        """Upsert a batch and count the markers listed, files opened and rows written."""
        listings.clear()
        table.upsert(spark.range(1, numPartitions=1), batch_id)
        marker_count = sum(
            name.startswith("version=") for names in listings for name in names
        )
        written_df = table.batches.read_folders(
            table.batches.versions.published(since=batch_id)
        )
        return (
            marker_count,
            len(table.read(before=batch_id).inputFiles()),
            written_df.count(),
        )

    monkeypatch.setattr("tillboard.sinks.folders.matching_names", spy_matching_names)
    table.upsert(spark.range(1000), 0)
    costs = {}
    for batch_id in range(1, 221):
        if batch_id in (20, 200, 220):
            costs[batch_id] = measure_cost(batch_id)
        elif batch_id < 20 or batch_id > 190:
            table.upsert(spark.range(1, numPartitions=1), batch_id)
        else:
            # The output repeats every four batches, so copy it instead of running the upsert.
            versions = table.batches.versions
            folder = shutil.copytree(
                versions.latest(batch_id - 3)[1], versions.new_folder(batch_id)
            )
            versions.publish(folder)
    assert costs[220] == costs[20] and costs[200][1:] == costs[20][1:]
    assert costs[20][2] < 300 and table.read().count() == 1000


def test_rolling_table_handles_batch_id_gaps(spark, tmp_path):
    table = RollingTable(spark, tmp_path, {"id": "bigint"}, ["id"], parts=4)
    for batch_id in (0, 3, 5, 1_000_005):
        table.upsert(spark.range(batch_id * 100, batch_id * 100 + 50), batch_id)
    assert table.read().count() == 200


def test_rolling_tally_counts_each_row_exactly_once(spark, tmp_path):
    table = RollingTally(spark, tmp_path, {"id": "bigint"}, ["id"], parts=3)
    rng, expected = random.Random(1), Counter()
    for batch_id in (0, 1, 2, 3, 5, 105):
        rows = [(rng.choice([None, *range(9)]), rng.choice([-1, 1])) for _ in range(12)]
        for _ in range(2 if batch_id == 3 else 1):
            table.add(
                create_df(spark, rows, id="bigint", copies="bigint").coalesce(1),
                batch_id,
            )
        for key, copies in rows:
            expected[key] += copies
        assert row_multiset(table.read()) == row_multiset(
            row for row in expected.items() if row[1]
        )
    assert_not_read(table.superseded(), table.read())


def test_rolling_tally_rejects_rolling_table_files(spark, tmp_path):
    RollingTable(spark, tmp_path, {"id": "bigint"}, ["id"]).upsert(spark.range(1), 0)
    with pytest.raises(Exception, match="another kind of table"):
        RollingTally(spark, tmp_path, {"id": "bigint"}, ["id"]).read()


def test_register_snapshot_points_catalog_table_at_latest_version(
    spark, tmp_path, rows_of
):
    table = SnapshotTable(spark, tmp_path / "it's here", SCHEMA)
    for rows in (OLD_ROWS, NEW_ROWS):
        table.publish(rows_of(rows))
        register_snapshot(table, "default.exposed")
        assert row_multiset(spark.sql("SELECT * FROM exposed")) == row_multiset(rows)


def test_append_to_table_matches_columns_by_name(spark, rows_of):
    rows_of(OLD_ROWS).write.saveAsTable("appended")
    append_to_table(rows_of(NEW_ROWS).select("number", "text", "day"), "appended")
    assert row_multiset(spark.table("appended")) == row_multiset(OLD_ROWS + NEW_ROWS)
