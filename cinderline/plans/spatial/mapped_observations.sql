-- The distinct observations that lie on the globe.
SELECT * FROM first_copies WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
