"""Tests for feature matrix partitioning and sort order, using synthetic trips."""

import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.modeling.features import build_feature_matrix
from tests.support import make_timestamp, create_df, make_trip


@pytest.fixture
def matrix(spark, small_tasks):
    trips_df = create_df(
        spark,
        schemas.TRIPS,
        [make_trip(n, n % 50, make_timestamp(n // 50), n % 50) for n in range(500)],
    )
    return build_feature_matrix(
        trips_df,
        create_df(spark, schemas.WEATHER, []),
        create_df(spark, schemas.HOLIDAYS, []),
    )


def test_feature_matrix_is_range_partitioned_by_station(matrix):
    partitions_df = matrix.rows.groupBy(F.spark_partition_id()).agg(
        F.sort_array(F.collect_set("station_id")).alias("stops")
    )
    station_ranges = sorted(row.stops for row in partitions_df.collect())
    assert len(station_ranges) > 1 and [
        station_id for station_ids in station_ranges for station_id in station_ids
    ] == list(range(50))


def test_stored_files_are_sorted_by_hour(spark, matrix):
    for path in matrix.stored().rows.inputFiles():
        hours = [row.demand_hour for row in spark.read.parquet(path).collect()]
        assert hours == sorted(hours)
