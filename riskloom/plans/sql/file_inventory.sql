-- Data files of the alert folders with their sizes.
WITH data AS (
  SELECT * FROM alert_csv_files
  WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\'
             OR regexp_matches(path, '(^|/)_[^/]*/'))
)
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name,
       length AS bytes, modification_time AS modified
FROM data
