-- uses: typed_schedules
SELECT * FROM typed_schedules
WHERE voyage_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY voyage_id
    ORDER BY loaded_at DESC, actual_arrival DESC NULLS LAST, estimated_arrival DESC NULLS LAST,
             vessel_mmsi DESC NULLS LAST, origin_port DESC NULLS LAST, destination_port DESC NULLS LAST
) = 1
