WITH RECURSIVE links AS (
    SELECT pickup_zone AS zone, dropoff_zone AS main_destination
    FROM silver_trips
    WHERE pickup_zone != dropoff_zone
    GROUP BY pickup_zone, dropoff_zone
    QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone) = 1
), neighbours AS (
    SELECT zone AS near, main_destination AS far FROM links
    UNION
    SELECT main_destination, zone FROM links
), connected AS (
    SELECT zone, zone AS member
    FROM (SELECT DISTINCT unnest([pickup_zone, dropoff_zone]) AS zone FROM silver_trips)
    UNION
    SELECT zone, far FROM connected JOIN neighbours ON member = near
)
SELECT zone, main_destination, min(member) AS area, count(*) AS area_zones
FROM connected LEFT JOIN links USING (zone)
GROUP BY zone, main_destination
