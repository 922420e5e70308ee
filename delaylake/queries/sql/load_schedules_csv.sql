-- uses: staged_csv_records
SELECT file_path, cells[1] AS voyage_id, cells[2] AS vessel_mmsi, cells[3] AS origin_port,
       cells[4] AS destination_port, estimated_arrival, actual_arrival
FROM staged_csv_records
WHERE reason IS NULL
