-- uses: categorised_notices
SELECT * EXCLUDE (loaded_at) FROM categorised_notices
