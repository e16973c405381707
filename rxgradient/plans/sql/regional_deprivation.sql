-- The home authority's ranks.
SELECT * FROM deprivation WHERE lad19cd = 'E06000021'
