-- uses: matched_pairs
SELECT *
FROM (SELECT DISTINCT * FROM matched_pairs)
QUALIFY count(*) OVER (PARTITION BY sid) = 1
