SELECT geolocation_zip_code_prefix AS zip_prefix,
       count(*) AS points,
       count(DISTINCT (geolocation_lat, geolocation_lng)) AS distinct_points,
       count(*) - count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                                  geolocation_city, geolocation_state)) AS repeated
FROM geolocation GROUP BY geolocation_zip_code_prefix
