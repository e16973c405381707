-- The antidepressant findings of every board.
-- uses: board_practices, board_rates, pairs=rank_and_rate_by_board, spearman_tests
SELECT board AS icb_code, practices, ranked_practices,
       round_even(sum_1 / (10 * count_1), 0) / 10 AS q1_mean,
       round_even(sum_5 / (10 * count_5), 0) / 10 AS q5_mean,
       round_even(100 * sum_1 * count_5 / nullif(sum_5 * count_1, 0), 0) / 100 AS ratio,
       r, p, coalesce(outliers, 0) AS outliers
FROM (
    SELECT board, count(*) AS practices, count(imd19) AS ranked_practices
    FROM board_practices
    GROUP BY ALL
)
LEFT JOIN (
    SELECT board,
           sum(cents) FILTER (imd_quintile = 1) AS sum_1,
           count(cents) FILTER (imd_quintile = 1) AS count_1,
           sum(cents) FILTER (imd_quintile = 5) AS sum_5,
           count(cents) FILTER (imd_quintile = 5) AS count_5
    FROM board_rates
    GROUP BY ALL
) USING (board)
LEFT JOIN (
    SELECT board, count(*) AS outliers
    FROM (
        SELECT board
        FROM (
            SELECT board, sum(cents) / (100 * count(*)) AS rate
            FROM board_rates
            WHERE practice_name IS NOT NULL
            GROUP BY board, practice_code, practice_name
        )
        WINDOW peers AS (PARTITION BY board)
        QUALIFY (rate - avg(rate) OVER peers) / nullif(stddev_samp(rate) OVER peers, 0) > 2
    )
    GROUP BY ALL
) USING (board)
LEFT JOIN spearman_tests ON subject = board
