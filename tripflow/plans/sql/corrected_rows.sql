-- The delivered rows that are in force after accepted files have replaced their months.
SELECT * FROM $delivered_rows ANTI JOIN $accepted_reissues USING (month) WHERE delivery = 'first' AND name_matches
UNION ALL
SELECT * FROM $delivered_rows SEMI JOIN $accepted_reissues USING (source_file) WHERE delivery = 'reissue'
