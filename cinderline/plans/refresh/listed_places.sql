-- The locations with null in place of NaN.
SELECT location_id, regiao, if(lat::VARCHAR LIKE '%nan', NULL, lat) AS lat,
       if(lon::VARCHAR LIKE '%nan', NULL, lon) AS lon
FROM locations
