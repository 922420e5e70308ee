-- uses: delay_features
SELECT * EXCLUDE (voyage_id) FROM delay_features
