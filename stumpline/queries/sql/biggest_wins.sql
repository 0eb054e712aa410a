-- uses: counted_margins
SELECT format, margin_unit,
       row_number() OVER (PARTITION BY format, margin_unit ORDER BY margin DESC, match_id)::INT AS place,
       match_id, winner, margin, match_date
FROM counted_margins QUALIFY place <= 10
