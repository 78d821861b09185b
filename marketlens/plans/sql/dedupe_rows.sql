-- One copy of each distinct coordinate sample (DuckDB).
SELECT DISTINCT * FROM geolocation
