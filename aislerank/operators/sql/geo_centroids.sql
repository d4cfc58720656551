SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS n_points
FROM geolocation
GROUP BY 1
