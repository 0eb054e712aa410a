SELECT DATE '2026-06-30' AS day
