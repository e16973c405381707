-- The three newest resources of the current catalogue response.
-- uses: catalogue_resources
SELECT name FROM catalogue_resources WHERE is_current ORDER BY name DESC, listed_at LIMIT 3
