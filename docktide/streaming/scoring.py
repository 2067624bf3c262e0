"""Score a stream of forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.modeling.features import MOMENTUM, WEATHER_FEATURES, HourlyConditions
from docktide.modeling.model import load_model
from docktide.modeling.scenarios import with_forecast
from docktide.operators.joins import skew_aware_join
from docktide.plans.forecasts import PREDICTED
from docktide.storage.batches import read_table
from docktide.storage.scratch import materialize
from docktide.streaming.job import StreamJob


def build_forecast_scoring_job(
    requests_df: DataFrame,
    model_dir: str,
    baseline_df: DataFrame,
    conditions: HourlyConditions,
    location: str,
) -> StreamJob:
    """Build a job that appends the saved model's prediction and inputs for each ``forecast_datetime, station_id``."""
    spark = requests_df.sparkSession
    keys = ["forecast_datetime", "station_id"]
    momentum_df = skew_aware_join(
        requests_df.select(*keys), materialize(baseline_df), "station_id"
    ).withColumn(MOMENTUM, F.zeroifnull("historical_avg"))
    features_df = conditions.describe(momentum_df, "forecast_datetime")
    scored_df = with_forecast(load_model(model_dir), features_df).select(
        *keys, MOMENTUM, *WEATHER_FEATURES, PREDICTED
    )
    output_path = f"{location}/table"
    writer = scored_df.writeStream.format("parquet").option("path", output_path)
    return StreamJob(
        spark,
        writer,
        location,
        lambda: read_table(spark, output_path, scored_df.schema),
    )
