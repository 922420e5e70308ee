-- uses: voyage_delay_causes
WITH totals AS (
    SELECT ifnull(arrived_in, 'all') AS arrival_month, ifnull(cause, 'all') AS cause,
           count(*) AS late_voyages, CAST(sum(delay_hours) AS BIGINT) AS lost_hours,
           count(DISTINCT destination_port) AS ports
    FROM (SELECT *, strftime(actual_arrival, '%Y-%m') AS arrived_in FROM voyage_delay_causes)
    GROUP BY CUBE (arrived_in, cause)
    HAVING count(*) > 0
)
SELECT part.*, part.lost_hours / whole.lost_hours AS share_of_hours
FROM totals part JOIN totals whole ON part.arrival_month = whole.arrival_month AND whole.cause = 'all'
