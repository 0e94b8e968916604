-- uses: shipments
SELECT
    carrier, date_trunc('month', shipped_at)::DATE AS month, count(*) AS shipments, count(transit_hours) AS deliveries,
    avg(transit_hours) AS avg_transit_hours, max(transit_hours) AS max_transit_hours
FROM shipments
GROUP BY ALL
