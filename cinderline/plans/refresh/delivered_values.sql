-- The readable rows of the delivered files, in the shape of the observations.
SELECT * EXCLUDE (file_id) FROM extract_observation_files
