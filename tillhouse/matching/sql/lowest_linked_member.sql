-- For `traits (member, trait)`, which the surrounding statement defines, each member's lowest
-- partner over any chain of shared traits. Lower labels spread until none improves.
WITH RECURSIVE labels (member, lowest) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM traits
    UNION ALL
    SELECT member, min(offer)
    FROM (SELECT trait, min(lowest) AS offer FROM labels JOIN traits USING (member) GROUP BY trait)
    JOIN traits USING (trait)
    JOIN recurring.labels known USING (member)
    WHERE offer < known.lowest
    GROUP BY member
)
FROM labels
