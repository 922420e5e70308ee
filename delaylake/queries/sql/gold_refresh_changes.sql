-- uses: typed_schedules, typed_weather, voyage_delay_analysis
WITH notices AS (
    SELECT port_code, count(*) OVER (PARTITION BY port_code) AS depth
    FROM port_notices WHERE loaded_at < TIMESTAMP '2025-05-15'
), waves AS (
    SELECT voyage_id, max(wave_height_m) AS wave
    FROM typed_weather WHERE loaded_at < TIMESTAMP '2025-05-15' GROUP BY ALL
), earlier AS (
    SELECT voyage_id, count(*) AS earlier_rows,
           max(list_sum([0, delay_hours / 48 * 0.5, wave / 10 * 0.3, depth / 20 * 0.2]))
               .greatest(0).least(1) AS risk_before
    FROM typed_schedules
    LEFT JOIN waves USING (voyage_id)
    LEFT JOIN notices ON destination_port = port_code
    WHERE loaded_at < TIMESTAMP '2025-05-15'
    GROUP BY voyage_id
), later AS (
    SELECT voyage_id, count(*) AS rows_after, max(predicted_risk_score) AS risk_after
    FROM voyage_delay_analysis WHERE voyage_id IS NOT NULL GROUP BY ALL
)
SELECT voyage_id,
       CASE WHEN earlier_rows IS NULL THEN 'new'
            WHEN abs(risk_after - risk_before) > 1e-9 THEN 'risk'
            WHEN earlier_rows <> rows_after THEN 'rows' END AS change_kind,
       ifnull(earlier_rows, 0) AS rows_before, rows_after, risk_before, risk_after
FROM later LEFT JOIN earlier USING (voyage_id)
WHERE change_kind IS NOT NULL
