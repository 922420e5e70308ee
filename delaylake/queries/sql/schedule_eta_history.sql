WITH loads AS (
    SELECT * FROM vessel_schedules
    WHERE voyage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voyage_id, loaded_at
                               ORDER BY actual_arrival DESC NULLS LAST, estimated_arrival DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY voyage_id ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1
         OR estimated_arrival IS DISTINCT FROM lag(estimated_arrival) OVER w
         OR actual_arrival IS DISTINCT FROM lag(actual_arrival) OVER w
)
SELECT voyage_id, CAST(row_number() OVER v AS INTEGER) AS version_no, estimated_arrival, actual_arrival,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       date_diff('hour', date_trunc('hour', lag(estimated_arrival) OVER v),
                 date_trunc('hour', estimated_arrival)) AS eta_shift_hours
FROM changes
WINDOW v AS (PARTITION BY voyage_id ORDER BY loaded_at)
