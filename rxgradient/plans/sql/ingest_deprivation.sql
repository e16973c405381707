-- The home authority's different deprivation features.
-- uses: read_lookup_features
SELECT DISTINCT fid, lsoa11cd, lsoa11nm, lad19cd, lad19nm, imd19
FROM read_lookup_features
WHERE layer = 'deprivation' AND lad19cd = 'E06000021'
