-- The observations without the intake's columns.
SELECT * EXCLUDE (delivery_id, received_at) FROM observations
