-- The pairs behind each board's correlation.
-- uses: board_rates
SELECT board AS subject, imd19 AS x, sum(cents) / (100 * count(*)) AS y
FROM board_rates
GROUP BY board, practice_code, imd19
