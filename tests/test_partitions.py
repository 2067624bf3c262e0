"""Test that partition sizes stay bounded as the number of trips grows."""

import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.plans import bikes, flows
from tests.support import make_timestamp, create_df, make_trip


def create_large_trips_df(spark):
    return create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(n, n % 50, make_timestamp(n), 50, bike=n % 1000)
            for n in range(3000)
        ],
    )


def count_total_and_max_partition_rows(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes)


@pytest.mark.parametrize("count", [flows.hourly_inventory_delta, flows.station_hours])
def test_station_hour_aggregations_have_bounded_partition_size(
    spark, small_tasks, count
):
    total_rows, max_partition_rows = count_total_and_max_partition_rows(
        count(create_large_trips_df(spark))
    )
    assert total_rows == 6000 and max_partition_rows < 200


def test_asset_trajectories_have_bounded_partition_size(spark, small_tasks):
    rebalanced_df = bikes.asset_trajectories(create_large_trips_df(spark)).where(
        "was_system_rebalanced = 1"
    )
    total_rows, max_partition_rows = count_total_and_max_partition_rows(rebalanced_df)
    assert total_rows == 2000 and max_partition_rows < 200
