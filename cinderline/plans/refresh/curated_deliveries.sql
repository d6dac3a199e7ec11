-- The curated observations when they come from the delivered files.
-- Read delivered_values in place of file_values.
SELECT * FROM curate_observations
