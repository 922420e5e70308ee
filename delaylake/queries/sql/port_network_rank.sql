-- uses: voyage_legs
WITH RECURSIVE size AS (
    SELECT count(*) AS n FROM port_directory
), transitions AS MATERIALIZED (
    SELECT a.port_code AS sender, b.port_code AS receiver,
           CASE WHEN a.port_code IN (SELECT origin_port FROM voyage_legs)
                THEN ifnull(sum(part), 0) ELSE 1 / n END AS part
    FROM size CROSS JOIN port_directory a CROSS JOIN port_directory b
    LEFT JOIN voyage_legs ON origin_port = a.port_code AND destination_port = b.port_code
    GROUP BY a.port_code, b.port_code, n
), ranks(iteration, port_code, network_rank) AS (
    SELECT 0, port_code, 1 / n FROM port_directory, size
    UNION ALL
    SELECT iteration + 1, receiver, 0.15 / n + 0.85 * sum(network_rank * part)
    FROM size, ranks JOIN transitions ON port_code = sender
    WHERE iteration < 20
    GROUP BY iteration, receiver, n
)
SELECT port_code,
       (SELECT count(*) FROM voyage_legs WHERE destination_port = port_code) AS inbound_voyages,
       (SELECT count(*) FROM voyage_legs WHERE origin_port = port_code) AS outbound_voyages,
       network_rank
FROM ranks
WHERE iteration = 20
