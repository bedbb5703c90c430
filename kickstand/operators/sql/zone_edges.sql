-- The edges of all usable rings, each with its zone's bounding box.
SELECT zone_id, kind, ring[n].lat AS lat1, ring[n].lng AS lng1,
    ring[n % len(ring) + 1].lat AS lat2, ring[n % len(ring) + 1].lng AS lng2,
    min(ring[n].lng) OVER (PARTITION BY zone_id) AS west, max(ring[n].lng) OVER (PARTITION BY zone_id) AS east
FROM (
    SELECT *, generate_subscripts(ring, 1) AS n
    FROM city_zones
    WHERE len(ring) >= 3 AND len([corner FOR corner IN ring IF corner.lat IS NULL OR corner.lng IS NULL]) = 0
)
