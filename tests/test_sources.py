from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.example import EXPECTED_REPORT, RUN_TIME, TABLES, with_run_time
from tests.support import (
    TABLE_SCHEMAS,
    row_multiset,
    create_df,
    collect_tuples,
    write_warehouse,
)
from tillboard import SchemaError, Warehouse, audits, flash_report, refresh_report
from tillboard.files import temporary_folder
from tillboard.session import (
    COALESCE_SETTING,
    PARTITIONS_SETTING,
    get_shared_dir,
    temporary_tables,
)
from tillboard.sources.schemas import FEED_TABLES


def test_supports_any_number_of_feeds(spark):
    tables = {
        name: create_df(spark, rows, **TABLE_SCHEMAS[name])
        for name, rows in TABLES.items()
    }
    tables |= {f"{prefix}_outlet": tables[f"{prefix}_b"] for prefix in FEED_TABLES}
    warehouse = Warehouse.from_frames(tables, feeds=["a", "b", "outlet"])
    assert row_multiset(flash_report(spark, warehouse, RUN_TIME)) == row_multiset(
        with_run_time(EXPECTED_REPORT + EXPECTED_REPORT[-2:])
    )
    assert collect_tuples(audits.cross_feed_order_numbers(spark, warehouse)) == [
        ("y1", 0, 1, 1, True, 30)
    ]


def test_from_catalog_supports_custom_table_names(spark, example):
    name_overrides = {"order_header_a": "web_orders"}
    spark.sql("CREATE DATABASE shop")
    for name in TABLES:
        spark.catalog.createTable(
            f"shop.{name_overrides.get(name, name)}", f"{example}/{name}.parquet"
        )
    warehouse = Warehouse.from_catalog(spark, "shop", stored_as=name_overrides)
    assert row_multiset(
        refresh_report(spark, warehouse, run_time=RUN_TIME)
    ) == row_multiset(with_run_time(EXPECTED_REPORT))


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_all_loaders_reject_join_key_type_mismatch(request, session):
    database = f"mistyped_{session}"
    spark = request.getfixturevalue(session)
    tables = {
        name: create_df(spark, rows, **TABLE_SCHEMAS[name])
        for name, rows in TABLES.items()
    }
    details_df = tables["booking_detail"]
    details_df = details_df.withColumn(
        "booking_header_id", details_df[0].cast("decimal(20,0)")
    )
    mistyped_tables = {**tables, "booking_detail": details_df}
    spark.sql(f"CREATE DATABASE {database}")
    for name, df in mistyped_tables.items():
        df.write.saveAsTable(f"{database}.{name}")
    for warehouse in (
        Warehouse.from_catalog(spark, database),
        Warehouse.from_frames(mistyped_tables),
        Warehouse.from_frames(tables).replacing(booking_detail=details_df),
    ):
        with pytest.raises(SchemaError, match="booking_header_id should be bigint"):
            flash_report(spark, warehouse, RUN_TIME)


@pytest.mark.parametrize("job", [audits.source_profile, refresh_report])
def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path, job):
    source = write_warehouse(tmp_path, TABLES)
    invalid_table = pa.table({"stock_id": [1], "quantity": ["ten"], "extra": [True]})
    pq.write_table(invalid_table, tmp_path / "stock_detail.parquet")
    with pytest.raises(SchemaError) as error:
        job(spark, source)
    assert str(error.value) == (
        "stock_detail.stock_status should be string but is missing; "
        "stock_detail.quantity should be bigint but is string"
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with temporary_folder(spark, str(tmp_path)) as folder:
        Path(urlparse(folder).path, "scrap").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_temporary_tables_coalesce_small_partitions(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, 300)
    session.conf.set(COALESCE_SETTING, "false")
    with temporary_tables(session) as materialize:
        materialized_df = materialize(session.range(5000).repartition("id"))
        assert (
            len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
        )
        assert row_multiset(materialized_df) == row_multiset(session.range(5000))
