-- uses: typed_schedules
SELECT * EXCLUDE (loaded_at) FROM typed_schedules
