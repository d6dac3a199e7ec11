-- After a full refresh the table holds every observation once.
SELECT * FROM observations
