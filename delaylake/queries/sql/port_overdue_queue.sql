-- uses: schedules_upsert_current
SELECT v.voyage_id, v.destination_port, v.estimated_arrival,
       count(o.voyage_id) AS overdue_voyages, min(o.estimated_arrival) AS oldest_due_at
FROM schedules_upsert_current v
LEFT JOIN schedules_upsert_current o
  ON o.destination_port = v.destination_port AND o.voyage_id <> v.voyage_id
 AND o.estimated_arrival <= v.estimated_arrival AND o.actual_arrival > v.estimated_arrival
WHERE v.destination_port IS NOT NULL AND v.estimated_arrival IS NOT NULL
GROUP BY ALL
