SELECT *,
       date_diff('hour', date_trunc('hour', estimated_arrival), date_trunc('hour', actual_arrival))
           AS delay_hours
FROM vessel_schedules
