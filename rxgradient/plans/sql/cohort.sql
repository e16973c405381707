-- The rates of ranked practices.
-- uses: placed_rates
SELECT * FROM placed_rates WHERE imd19 IS NOT NULL
