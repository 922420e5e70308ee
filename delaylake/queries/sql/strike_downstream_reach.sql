-- uses: voyage_legs, latest_notices
WITH RECURSIVE walks(port_code, hops, strike_port) AS (
    SELECT port_code, 0, port_code
    FROM latest_notices JOIN port_directory USING (port_code) WHERE delay_category = 'strike'
    UNION ALL
    SELECT destination_port, hops + 1, min(strike_port)
    FROM walks JOIN voyage_legs ON port_code = origin_port
    WHERE hops < (SELECT count(*) FROM port_directory)
    GROUP BY destination_port, hops
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY hops) = 1
