"""Initialize a warehouse from existing tables."""

from collections.abc import Sequence

from docktide.sources.tables import Tables
from docktide.storage.warehouse import TABLES, Warehouse


def build_warehouse(
    warehouse: Warehouse,
    source: Tables,
    table_names: Sequence[str] = TABLES,
    for_lookups: bool = True,
) -> None:
    """Set up the tables and views, and copy each of ``table_names`` from ``source`` if the target is empty."""
    warehouse.set_up()
    if "dim_stations" in table_names and warehouse.stations().isEmpty():
        warehouse.replace_stations(source.stations())
    if "dim_weather" in table_names and warehouse.weather().isEmpty():
        warehouse.append_weather(source.weather())
    if "fact_trips" in table_names and warehouse.trips().isEmpty():
        warehouse.append_trips(source.trips(), for_lookups)
    if "fact_forecasts" in table_names and warehouse.forecasts().isEmpty():
        warehouse.replace_forecasts(source.forecasts())
