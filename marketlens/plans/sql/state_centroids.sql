-- Mean of each state's de-duplicated coordinate samples, rounded to 6 places (DuckDB).
WITH g AS (SELECT DISTINCT * FROM geolocation),
gx AS (
    SELECT geolocation_state AS state, TRY_CAST(geolocation_lat AS DECIMAL(10,6)) AS lat, TRY_CAST(geolocation_lng AS DECIMAL(10,6)) AS lng
    FROM g
),
ce AS (
    SELECT state,
        CASE WHEN COUNT(lat) = 0 THEN NULL ELSE CAST(sign(SUM(lat)) * ((2 * abs(CAST(SUM(lat) * 1000000 AS HUGEINT)) + COUNT(lat)) // (2 * COUNT(lat))) / 1000000 AS DECIMAL(10,6)) END AS lat,
        CASE WHEN COUNT(lng) = 0 THEN NULL ELSE CAST(sign(SUM(lng)) * ((2 * abs(CAST(SUM(lng) * 1000000 AS HUGEINT)) + COUNT(lng)) // (2 * COUNT(lng))) / 1000000 AS DECIMAL(10,6)) END AS lng
    FROM gx GROUP BY state
)
SELECT state, lat, lng FROM ce
