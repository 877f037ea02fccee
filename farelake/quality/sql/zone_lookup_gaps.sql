-- uses: zone_net_flow
WITH used AS (
    SELECT zone_id, sum(pickups)::BIGINT AS pickups, sum(dropoffs)::BIGINT AS dropoffs
    FROM zone_net_flow
    GROUP BY zone_id
)
SELECT zone_id, if(LocationID IS NULL, 'unlisted', 'no borough') AS gap, pickups, dropoffs
FROM used LEFT JOIN zone_lookup ON LocationID = zone_id
WHERE borough IS NULL
UNION ALL
SELECT LocationID, 'unused', 0, 0 FROM zone_lookup ANTI JOIN used ON LocationID = zone_id
