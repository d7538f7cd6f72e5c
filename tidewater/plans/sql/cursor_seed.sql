-- The cursor table after seeding: the stored row, which is kept.
-- Reads download_cursor.
SELECT current_date, current_hour FROM download_cursor
