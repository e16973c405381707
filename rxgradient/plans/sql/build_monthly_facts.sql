-- The fact table.
-- uses: placed_rates, air_quality_by_month
SELECT * EXCLUDE (cents) FROM placed_rates LEFT JOIN air_quality_by_month USING (year, month)
