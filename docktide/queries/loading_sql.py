"""DuckDB SQL equivalents of the queries in :mod:`docktide.queries.loading`."""

from docktide.queries.common_sql import HOURLY_DELTA_CTES, TRIP_COLUMNS, gated


def _split_csv_sql(line_expr: str) -> str:
    return f"""[
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _header_names_sql(header_expr: str) -> str:
    cells_expr = _split_csv_sql(
        f"regexp_replace({header_expr}, '^(ï»¿|\\x{{FEFF}})', '')"
    )
    return (
        f"[replace(lower(trim(ifnull(label, ''))), ' ', '_') FOR label IN {cells_expr}]"
    )


def _text_cell_sql(column: str) -> str:
    return f"cells[list_position(bound, '{column}')]"


def _integer_cell_sql(column: str, sql_type: str = "BIGINT") -> str:
    return rf"TRY_CAST(regexp_extract({_text_cell_sql(column)}, '^ *([+-]?\d+)(\.0)? *$', 1) AS {sql_type}) AS {column}"


def _time(column: str) -> str:
    return rf"""if(
        regexp_full_match({column}, ' *(\d{{4}}-\d\d-\d\d \d\d|\d\d?/\d\d?/\d{{4}} \d\d?):\d\d(:\d\d)? *'),
        try_strptime(trim({column}), ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']),
        NULL)"""


def _integer_field_sql(field: str, sql_type: str) -> str:
    decimal_expr = f"TRY_CAST(entry ->> '{field}' AS DECIMAL(38, 10))"
    return f"if({decimal_expr} % 1 = 0, TRY_CAST({decimal_expr} AS {sql_type}), NULL) AS {field}"


_HEADERS_CTE = f"""
headers AS (
    SELECT source_file, line_no AS header_line_no, line AS header, {_header_names_sql("line")} AS labels,
        [if(label IN ('trip__duration', 'trip_duration', 'duration'), 'trip_duration_seconds', label)
            FOR label IN labels] AS bound
    FROM (FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) = 1)
    WHERE source_file LIKE '%.csv'),
record_lines AS (
    SELECT source_file, line_no, bound, {_split_csv_sql("line")} AS cells
    FROM ledger_lines JOIN headers USING (source_file) WHERE line_no > header_line_no AND line <> '')"""

_RECORDS_CTES = f"""{_HEADERS_CTE},
records AS MATERIALIZED (
    SELECT source_file, line_no, {_integer_cell_sql("trip_id")}, {_integer_cell_sql("trip_duration_seconds", "INT")},
        {_integer_cell_sql("start_station_id")}, {_text_cell_sql("start_time")} AS start_time,
        {_integer_cell_sql("end_station_id")}, {_text_cell_sql("end_time")} AS end_time, {_integer_cell_sql("bike_id")},
        {_text_cell_sql("user_type")} AS user_type, {_text_cell_sql("bike_model")} AS bike_model
    FROM record_lines)"""

LEDGER_TRIPS_CTES = f"""{_RECORDS_CTES}, {gated("records")},
ledger_trips AS (
    SELECT * REPLACE ({_time("start_time")} AS start_time, {_time("end_time")} AS end_time) FROM first_clean)"""

FEED_ENTRIES_CTES = f"""
documents AS MATERIALIZED (
    SELECT feed_id, district_id, fetched_at, TRY_CAST(body AS JSON) -> '$.data.stations' AS stations
    FROM station_feed WHERE http_status = 200 AND json_type(stations) = 'ARRAY'),
listed AS (
    SELECT feed_id, fetched_at, is_latest, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (
        SELECT *, stations -> '$[*]' AS entries,
            row_number() OVER (PARTITION BY district_id ORDER BY fetched_at DESC, feed_id DESC) = 1 AS is_latest
        FROM documents)),
entries AS MATERIALIZED (
    SELECT {_integer_field_sql("station_id", "BIGINT")},
        nullif(CASE 'VARCHAR' WHEN json_type(entry, '$.name') THEN (entry ->> '$.name')
            WHEN json_type(entry, '$.name[0].text') THEN (entry ->> '$.name[0].text') END, '') AS name,
        TRY_CAST(entry ->> 'lat' AS DECIMAL(9, 6)) AS lat, TRY_CAST(entry ->> 'lon' AS DECIMAL(9, 6)) AS lon,
        {_integer_field_sql("capacity", "INT")}, feed_id, fetched_at, entry_no, is_latest
    FROM listed)"""

DOWNLOADED_WEATHER_CTES = rf"""
downloads AS (
    SELECT source_file, regexp_split_to_array(body, '\r?\n') AS lines, {_header_names_sql("lines[1]")} AS bound
    FROM weather_files WHERE http_status = 200),
download_lines AS MATERIALIZED (
    SELECT source_file, line_no, bound, {_split_csv_sql("line")} AS cells,
        cells[list_position([label LIKE '%date/time%' FOR label IN bound], true)] AS written
    FROM (SELECT source_file, bound, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM downloads)
    WHERE line_no > 1 AND line <> ''),
timed_lines AS (
    SELECT *, if(written LIKE '%/%', NULL, {_time("written")}) AS datetime_local,
        row_number() OVER (PARTITION BY datetime_local ORDER BY source_file, line_no) = 1 AS is_first
    FROM download_lines),
downloaded_weather AS (
    SELECT datetime_local,
        TRY_CAST({_text_cell_sql("temp_(°c)")} AS DECIMAL(5, 2)) AS temperature_celsius,
        ifnull(TRY_CAST({_text_cell_sql("precip._amount_(mm)")} AS DECIMAL(5, 2)), 0)::DECIMAL(5, 2) AS precipitation_mm,
        TRY_CAST({_text_cell_sql("wind_spd_(km/h)")} AS INT) AS wind_speed_kmh,
        TRY_CAST({_text_cell_sql("stn_press_(kpa)")} AS DECIMAL(6, 2)) AS station_pressure_kpa
    FROM timed_lines WHERE year(datetime_local) = 2025 AND is_first)"""

INGEST_STATION_FEED = f"WITH {FEED_ENTRIES_CTES} SELECT station_id, name, lat, lon, capacity FROM entries WHERE is_latest"

SEED_STATION_DIMENSION = f"""{INGEST_STATION_FEED} AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY name, lat, lon, capacity) = 1"""

UPSERT_STATION_DIMENSION = f"""
WITH {FEED_ENTRIES_CTES},
newest AS (
    FROM entries WHERE is_latest AND station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, feed_id DESC, entry_no) = 1)
SELECT station_id, ifnull(n.name, s.name) AS name, ifnull(n.lat, s.lat) AS lat, ifnull(n.lon, s.lon) AS lon,
    ifnull(n.capacity, s.capacity) AS capacity,
    CASE WHEN s.station_id IS NULL THEN 'inserted'
        WHEN (ifnull(n.name, s.name), ifnull(n.lat, s.lat), ifnull(n.lon, s.lon), ifnull(n.capacity, s.capacity))
            IS DISTINCT FROM (s.name, s.lat, s.lon, s.capacity) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM dim_stations s FULL JOIN newest n USING (station_id)"""

STATION_DIMENSION_HISTORY = f"""
WITH {FEED_ENTRIES_CTES},
observations AS (
    FROM entries WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY feed_id DESC, entry_no) = 1),
changes AS (
    FROM observations
    QUALIFY (name, lat, lon, capacity)
        IS DISTINCT FROM lag((name, lat, lon, capacity)) OVER (PARTITION BY station_id ORDER BY fetched_at))
SELECT station_id, (row_number() OVER station)::INT AS version_no, name, lat, lon, capacity,
    fetched_at AS valid_from, lead(fetched_at) OVER station AS valid_to
FROM changes WINDOW station AS (PARTITION BY station_id ORDER BY fetched_at)"""

RECOVER_GHOST_STATIONS = f"""
WITH {gated("staged_trips")}
SELECT *, false AS recovered FROM dim_stations
UNION ALL
SELECT DISTINCT station_id, 'Archived Historical Station', 43.6532, -79.3832, 0, true
FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id FROM gated)
ANTI JOIN dim_stations USING (station_id)"""

LOAD_WEATHER_YEAR = f"""
WITH {DOWNLOADED_WEATHER_CTES}
FROM downloaded_weather UNION ALL FROM dim_weather WHERE year(datetime_local) <> 2025"""

READ_TRIP_LEDGERS = f"WITH {_RECORDS_CTES} FROM records"

LEDGER_HEADER_DRIFT = f"""
WITH {_HEADERS_CTE},
compared AS (SELECT *, string_split('{TRIP_COLUMNS}', ', ') AS expected FROM headers)
SELECT source_file, regexp_matches(header, '^(ï»¿|\\x{{FEFF}})') AS has_bom,
    labels[list_position(bound, 'trip_duration_seconds')] AS duration_header,
    ifnull(array_to_string([label FOR label IN expected IF label NOT IN bound], ','), '') AS missing_columns,
    ifnull(array_to_string([label FOR label IN bound IF label <> '' AND label NOT IN expected], ','), '')
        AS extra_columns,
    list_has_all(bound, ['trip_id', 'trip_duration_seconds', 'start_station_id', 'end_station_id']) AS loadable,
    (SELECT count(*) FROM record_lines r WHERE r.source_file = compared.source_file) AS records
FROM compared"""

QUARANTINE_TRIPS = f"""
WITH {_RECORDS_CTES}, {gated("records")}
SELECT source_file, line_no, {TRIP_COLUMNS}, 'ERR_DURATION_OUT_OF_BOUNDS' AS quarantine_reason
FROM gated WHERE NOT is_clean"""

TRIP_LOAD_AUDIT = f"""
WITH {_RECORDS_CTES}, {gated("records")},
tallies AS (
    SELECT source_file, 'ledger' AS kind FROM headers
    UNION ALL SELECT source_file, 'record' FROM records
    UNION ALL SELECT source_file, if(is_clean, 'clean', 'quarantined') FROM gated
    UNION ALL SELECT source_file, 'inserted' FROM first_clean ANTI JOIN fact_trips USING (trip_id)
    UNION ALL SELECT min(source_file), 'recovered'
    FROM (SELECT source_file, unnest([start_station_id, end_station_id]) AS station_id FROM gated)
    ANTI JOIN dim_stations USING (station_id) GROUP BY station_id)
SELECT source_file, count(*) FILTER (kind = 'record') AS records,
    records - count(*) FILTER (kind IN ('clean', 'quarantined')) AS dropped,
    count(*) FILTER (kind = 'quarantined') AS quarantined, count(*) FILTER (kind = 'clean') AS clean,
    count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'recovered') AS recovered_stations
FROM tallies GROUP BY ROLLUP (source_file)"""

LOAD_TRIPS = f"""
WITH {LEDGER_TRIPS_CTES}
FROM fact_trips UNION ALL SELECT {TRIP_COLUMNS} FROM ledger_trips ANTI JOIN fact_trips USING (trip_id)"""

RESUME_TRIP_LOAD = f"""
WITH {_RECORDS_CTES}, {gated("records")},
runs AS (
    SELECT source_file, if(row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2, 1, 2) AS run_no
    FROM headers)
SELECT trip_id, trip_duration_seconds, source_file, line_no, run_no
FROM first_clean JOIN runs USING (source_file) ANTI JOIN fact_trips USING (trip_id)"""

INSERT_NEW_TRIPS = f"""
SELECT {TRIP_COLUMNS} FROM staged_trips ANTI JOIN fact_trips USING (trip_id) WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file, line_no) = 1"""

MERGE_LATE_TRIPS_INTO_FLOWS = f"""
WITH {HOURLY_DELTA_CTES}, {gated("staged_trips")},
late AS (FROM first_clean ANTI JOIN fact_trips USING (trip_id)),
added AS (
    SELECT station_id, date_trunc('hour', moment) AS demand_hour, sum(arrives) AS arrivals,
        sum(1 - arrives) AS departures
    FROM (SELECT start_station_id AS station_id, start_time AS moment, 0 AS arrives FROM late
        UNION ALL SELECT end_station_id, end_time, 1 FROM late)
    WHERE moment IS NOT NULL GROUP BY ALL)
SELECT station_id, demand_hour, (ifnull(h.inbound_volume, 0) + arrivals)::BIGINT AS inbound_volume,
    (ifnull(h.outbound_volume, 0) + departures)::BIGINT AS outbound_volume,
    (ifnull(net, 0) + arrivals - departures)::BIGINT AS net_inventory_change,
    if(net IS NULL, 'inserted', 'updated') AS outcome
FROM added LEFT JOIN station_hours h USING (station_id, demand_hour)"""
