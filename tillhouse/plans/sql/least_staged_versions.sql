WITH staged AS (
    SELECT * EXCLUDE (file_name) FROM stage_csv_exports WHERE transaction_id IS NOT NULL
)
SELECT DISTINCT ON (transaction_id) * FROM staged ORDER BY COLUMNS(*) NULLS FIRST
