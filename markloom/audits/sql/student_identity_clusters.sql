-- uses: clean_roster
WITH RECURSIVE reach (sid, reached) AS (
    SELECT DISTINCT sid, sid FROM clean_roster WHERE sid IS NOT NULL
    UNION
    SELECT reach.sid, other.sid
    FROM reach
    JOIN clean_roster AS own ON own.sid = reach.reached
    JOIN clean_roster AS other ON other.email = own.email AND other.sid IS NOT NULL
)
SELECT
    reach.sid AS netid,
    min(reached) AS cluster_netid,
    count(DISTINCT reached) AS n_netids,
    count(DISTINCT email) AS n_emails
FROM reach
JOIN clean_roster AS r ON r.sid = reach.reached
GROUP BY reach.sid
