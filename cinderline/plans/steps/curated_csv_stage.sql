-- A CSV stage changes no curated value.
SELECT * FROM curate_observations
