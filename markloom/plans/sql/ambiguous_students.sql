-- uses: matched_pairs
SELECT sid
FROM (SELECT DISTINCT * FROM matched_pairs)
GROUP BY sid
HAVING count(*) > 1
