-- The digest of the reports when the observations come from the delivered files.
-- Read delivered_values in place of file_values.
SELECT * FROM report_digest
