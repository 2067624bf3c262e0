"""Tests for scratch storage, batch tables, the warehouse and its SQL views."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docktide import schemas
from docktide.jobs.build import build_warehouse
from docktide.jobs.flows import sync_station_hours
from docktide.jobs.trips import insert_new_trips
from docktide.operators.joins import fits_broadcast, materialize_with_broadcast_check
from docktide.queries import reports_sql
from docktide.sources.tables import Tables
from docktide.storage import files
from docktide.storage.batches import AppendTable, CounterTable, KeyedTable
from docktide.storage.catalog import VIEWS
from docktide.storage.csv_files import read_csv, replace_csv
from docktide.storage.scratch import (
    IterationStore,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from docktide.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    create_df,
    get_physical_plan,
    collect_sorted,
    make_trip,
)

COUNTS_SCHEMA = schemas.build_schema(key=LongType(), value=LongType())


def reading(timestamp):
    return timestamp, Decimal("1.5"), None, 3, None


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        inner_dir = create_scratch_dir(spark)
        assert inner_dir.startswith(get_checkpoint_dir(spark)) and files.exists(
            spark, inner_dir
        )
    assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    keys_df = spark.range(100).toDF("key")
    with pytest.raises(Exception, match="last row"):
        table.append(
            keys_df.withColumn("value", F.assert_true(F.col("key") < 99, "last row"))
        )
    assert table.batch_ids() == [] and table.read().isEmpty()
    table.append(keys_df, 0)
    table.append(keys_df, 0)
    assert table.read().count() == 100


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], snapshot_every=2)
    batches = [
        [(1, 10, None), (2, 20, None), (3, 30, None)],
        [(1, None, False), (2, 0, True)],
        [(2, 22, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(
            create_df(spark, "key long, value long, withdrawn boolean", rows), batch_id
        )
    assert (tmp_path / "snapshots" / "batch_id=1").exists()
    assert collect_sorted(table.read()) == [(1, None), (2, 22), (3, 30)]
    assert collect_sorted(table.read(as_of=1)) == [(1, None), (3, 30)]
    assert collect_sorted(
        table.read(as_of=0, only=create_df(spark, "key long", [(2,), (2,)]))
    ) == [(2, 20)]


def test_counter_table_counts_each_batch_once_across_snapshots(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], snapshot_every=2)
    for batch_id in (0, 1, 1, 2):
        table.merge(create_df(spark, COUNTS_SCHEMA, [(1, 10**batch_id)]), batch_id)
    assert collect_sorted(table.read()) == [(1, 111)]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a, "b"',
        '"',
        "two\nlines",
        "cr\rlf\r\n",
        "slash\\",
        "#1",
        "東口 🚲",
        "name",
    ]
    df = create_df(
        spark,
        "name string, number int",
        [(name, n) for n, name in enumerate(names)] + [(None, None)],
    )
    replace_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)


def test_replace_csv_preserves_old_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    df = spark.range(1)
    replace_csv(df, output_dir)
    with pytest.raises(Exception, match="broken"):
        replace_csv(
            df.select(F.raise_error("broken").cast("long").alias("id")), output_dir
        )
    assert collect_sorted(read_csv(spark, output_dir, df.schema)) == [(0,)]
    replace_csv(spark.range(5, 6), output_dir)
    assert collect_sorted(read_csv(spark, output_dir, df.schema)) == [(5,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [".retired", "out"]


def test_trips_between_prunes_month_partitions(spark, warehouse):
    start_times = [
        datetime(2025, 1, 31),
        datetime(2025, 2, 1),
        datetime(2025, 2, 9),
        datetime(2025, 3, 1),
        None,
    ]
    warehouse.append_trips(
        create_df(
            spark,
            schemas.TRIPS,
            [make_trip(n, 1, time, 2) for n, time in enumerate(start_times)],
        )
    )
    result_df = warehouse.trips_between(datetime(2025, 2, 1), datetime(2025, 2, 9))
    assert collect_sorted(result_df, "trip_id") == [(1,)]
    assert re.search(
        r"PartitionFilters: \[\(+start_month#\d+ >= 2025-02-01",
        get_physical_plan(result_df),
    )


def test_replace_weather_year_rejects_invalid_rows_and_accepts_empty_input(
    spark, warehouse
):
    row_2024 = reading(datetime(2024, 12, 31, 23))
    row_2025 = reading(datetime(2025, 1, 1))
    warehouse.append_weather(create_df(spark, schemas.WEATHER, [row_2024, row_2025]))
    for invalid_rows in ([row_2025, row_2025], [row_2024], [reading(None)]):
        with pytest.raises(ValueError):
            warehouse.replace_weather_year(
                create_df(spark, schemas.WEATHER, invalid_rows), 2025
            )
    assert collect_sorted(warehouse.weather()) == [row_2024, row_2025]
    warehouse.replace_weather_year(create_df(spark, schemas.WEATHER, []), 2025)
    assert collect_sorted(warehouse.weather()) == [row_2024]


def test_views_match_report_sql(spark, awkward_dir, tmp_path, as_if_large):
    build_warehouse(
        Warehouse(spark, str(tmp_path), database="awkward"), Tables(spark, awkward_dir)
    )
    for view in VIEWS:
        assert_matches_sql(
            spark.table(f"awkward.{view}"),
            awkward_dir,
            getattr(reports_sql, view.upper()),
        )


def test_views_reflect_subsequent_writes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "analyst's warehouse"), database="live")
    warehouse.set_up()
    assert collect_sorted(spark.table("live.network_scorecard")) == [(0, 0, None, None)]
    for trip_id in (1, 2):
        warehouse.append_trips(
            create_df(
                spark,
                schemas.TRIPS,
                [make_trip(trip_id, 1, make_timestamp(trip_id), 2)],
            )
        )
    spark.sql("INSERT INTO live.dim_stations VALUES (1, 'Added in SQL', 0, 0, 5)")
    assert collect_sorted(spark.table("live.network_scorecard")) == [
        (1, 2, 1, Decimal("9.00"))
    ]


def test_sql_inserts_use_declared_schema_and_are_visible_to_jobs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="by_hand")
    warehouse.set_up()
    assert {
        table: spark.table(f"by_hand.{table}").schema for table in schemas.WAREHOUSE
    } == schemas.WAREHOUSE
    warehouse.append_trips(
        create_df(spark, schemas.TRIPS, [make_trip(1, 1, make_timestamp(8), None)])
    )
    sync_station_hours(warehouse)
    spark.sql(
        f"INSERT INTO by_hand.fact_trips VALUES (2, 300, 1, TIMESTAMP_NTZ '{make_timestamp(8)}', NULL, NULL, 1, 'a', 'b')"
    )
    staged_rows = [
        (*make_trip(trip_id, 1, make_timestamp(8), None), "late.csv", trip_id)
        for trip_id in (2, 3)
    ]
    assert (
        insert_new_trips(warehouse, create_df(spark, schemas.STAGED_TRIPS, staged_rows))
        == 1
    )
    for _ in range(2):
        assert collect_sorted(
            warehouse.trips_between(make_timestamp(), make_timestamp(9)), "trip_id"
        ) == [(1,), (2,), (3,)]
        assert collect_sorted(sync_station_hours(warehouse).read()) == [
            (1, make_timestamp(8), 0, 3, -3)
        ]
        assert spark.table("by_hand.fact_trips").count() == 3

    weather_df = create_df(
        spark,
        schemas.WEATHER,
        [reading(datetime(2024, 6, 1)), reading(datetime(2025, 6, 1))],
    )
    weather_df.write.insertInto("by_hand.dim_weather")
    warehouse.replace_weather_year(
        create_df(spark, schemas.WEATHER, [reading(make_timestamp())]), 2025
    )
    assert collect_sorted(spark.table("by_hand.dim_weather"), "datetime_local") == [
        (datetime(2024, 6, 1),),
        (make_timestamp(),),
    ]


@pytest.mark.parametrize(
    "doomed",
    [(".staging",), (".staging", ".aside")],
    ids=["one rename fails", "the job dies"],
)
def test_overwrite_failure_between_renames_preserves_existing_rows(
    spark, warehouse, monkeypatch, doomed
):
    existing_rows = [reading(make_timestamp())]
    original_move = files.move

    def move_with_injected_failure(spark, source, target):
        if source.rpartition("/")[2].startswith(doomed):
            raise OSError("storage went away")
        original_move(spark, source, target)

    warehouse.append_weather(create_df(spark, schemas.WEATHER, existing_rows))
    warehouse.replace_forecasts(
        create_df(spark, schemas.FORECASTS, [(make_timestamp(), 1, None)])
    )
    with monkeypatch.context() as patch:
        patch.setattr(files, "move", move_with_injected_failure)
        with pytest.raises(OSError):
            warehouse.replace_weather_year(create_df(spark, schemas.WEATHER, []), 2025)
        with pytest.raises(OSError):
            warehouse.replace_forecasts(create_df(spark, schemas.FORECASTS, []))
    recovered_warehouse = (
        Warehouse(spark, warehouse.root) if ".aside" in doomed else warehouse
    )
    assert (
        collect_sorted(recovered_warehouse.weather()),
        collect_sorted(recovered_warehouse.forecasts()),
    ) == (existing_rows, [(make_timestamp(), 1, None)])


def test_multilevel_snapshots_preserve_tombstones_and_skip_compacted_batches(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(7):
        rows = [(batch_id, batch_id, False), *[(0, 0, True)] * (batch_id == 5)]
        table.merge(
            create_df(spark, "key long, value long, withdrawn boolean", rows), batch_id
        )
    assert collect_sorted(table.read()) == [(key, key) for key in range(1, 7)]
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "snapshots_2/batch_id=3",
        "snapshots/batch_id=5",
        "changes/batch_id=6",
    }


def test_iteration_store_retains_only_latest_result_and_kept_result_outlives_scope(
    spark,
):
    with scratch_scope(spark) as scope:
        iteration_store = IterationStore()
        first_df = iteration_store.store(spark.range(3))
        second_df = iteration_store.store(first_df.where("id > 0"))
        assert not files.exists(spark, first_df.inputFiles()[0])
        retained_df = scope.keep(second_df)
    assert not files.exists(spark, second_df.inputFiles()[0]) and collect_sorted(
        retained_df
    ) == [(1,), (2,)]


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    narrow_df, wide_df = (
        spark.range(100).select(F.struct(F.repeat(F.lit("x"), width)))
        for width in (10, 2**20)
    )
    assert fits_broadcast(narrow_df) and materialize_with_broadcast_check(narrow_df)[1]
    assert (
        not fits_broadcast(wide_df) and not materialize_with_broadcast_check(wide_df)[1]
    )
