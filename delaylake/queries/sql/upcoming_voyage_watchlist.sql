-- uses: schedules_upsert_current, scored_schedules
SELECT DISTINCT v.voyage_id, vessel_name, v.destination_port, v.estimated_arrival, predicted_risk_score
FROM schedules_upsert_current v JOIN scored_schedules s
  ON v.voyage_id = s.voyage_id AND s.actual_arrival IS NULL
 AND v.vessel_mmsi IS NOT DISTINCT FROM s.vessel_mmsi
 AND v.destination_port IS NOT DISTINCT FROM s.destination_port
WHERE v.actual_arrival IS NULL AND v.estimated_arrival >= TIMESTAMP '2025-06-01'
