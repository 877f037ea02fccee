WITH records AS (
    SELECT
        * EXCLUDE (delivered_at),
        min(delivered_at) AS delivered_at,
        count(*) > count(sighting.delivered_at) AS published
    FROM (SELECT * FROM feed_trips UNION ALL BY NAME SELECT * FROM raw_trips) AS sighting
    GROUP BY ALL
)
SELECT * EXCLUDE (published) FROM records WHERE NOT published
