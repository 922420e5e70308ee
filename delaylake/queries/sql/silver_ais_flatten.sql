-- uses: typed_positions
SELECT * EXCLUDE (loaded_at) FROM typed_positions
