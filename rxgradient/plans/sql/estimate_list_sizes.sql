-- Patients per practice code: its items over 3 months at 0.7 items a month.
SELECT practice_code, sum(items)::BIGINT AS total_items,
       round(sum(items) * 10 / 21) AS est_list_size
FROM prescribing
GROUP BY ALL
