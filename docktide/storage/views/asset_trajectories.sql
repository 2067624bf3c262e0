-- Each trip beside the end of the same bike's previous trip, flagged where a truck must have moved the bike.
-- A bike id with very many trips, null included, is windowed hour by hour so that no task gets all of them;
-- `handovers` then supplies the previous trip for the first one of each piece.
WITH busy_bikes AS (
    SELECT bike_id AS busy_id, count(*) AS trips
    FROM {database}.fact_trips
    GROUP BY bike_id
    HAVING trips > {max_group_rows}
),
pieces AS (
    SELECT
        *,
        struct(
            bike_id,
            CASE WHEN trips IS NOT NULL THEN struct(
                start_time IS NULL AS undated,
                CAST(start_time AS DATE) AS start_date,
                hour(start_time) AS start_hour,
                if(start_time IS NULL, shiftright(trip_id, 16), 0) AS id_range
            ) END AS span
        ) AS piece
    FROM {database}.fact_trips
    LEFT JOIN busy_bikes ON bike_id <=> busy_id
),
handovers AS (
    SELECT
        piece,
        lag(max_by(struct(end_station_id, end_time), struct(start_time, trip_id)))
            OVER (PARTITION BY piece.bike_id ORDER BY piece.span) AS handed_over
    FROM pieces
    WHERE trips IS NOT NULL
    GROUP BY piece
),
linked AS (
    SELECT
        *,
        coalesce(
            lag(struct(end_station_id, end_time)) OVER (PARTITION BY piece ORDER BY start_time NULLS LAST, trip_id),
            handed_over
        ) AS previous
    FROM pieces
    LEFT JOIN handovers USING (piece)
)
SELECT
    trip_id,
    bike_id,
    start_station_id,
    start_time,
    end_station_id,
    end_time,
    previous.end_station_id AS previous_end_station_id,
    previous.end_time AS previous_end_time,
    if(start_station_id != previous.end_station_id, 1, 0) AS was_system_rebalanced
FROM linked
