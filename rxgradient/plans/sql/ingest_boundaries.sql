-- The outlines of the home authority's areas.
-- uses: read_lookup_features, read_boundaries
SELECT * FROM read_boundaries
WHERE lsoa21cd IN (
    SELECT lsoa21cd FROM read_lookup_features WHERE layer = 'authority' AND ltla22cd = 'E06000021'
)
