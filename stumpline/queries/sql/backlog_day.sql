SELECT DATE '2026-07-14' AS day
