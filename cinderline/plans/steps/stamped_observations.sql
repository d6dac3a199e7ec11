-- Each observation's time of arrival beside the load time.
SELECT src_pos, received_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS data_carga FROM observations
