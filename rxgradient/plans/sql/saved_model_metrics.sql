-- How well the delivered model fits.
-- uses: score_saved_model
SELECT count(*) AS n, 1 - avg(residual ^ 2) / nullif(var_pop(label), 0) AS r2,
       avg(abs(residual)) AS mae_log, avg(abs(exp(label) - exp(prediction))) AS mae_rate
FROM score_saved_model
