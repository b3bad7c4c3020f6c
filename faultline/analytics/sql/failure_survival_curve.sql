-- uses: spells
WITH lengths AS (
    SELECT group_name, ceil(n_hours / 24)::BIGINT AS n_days,
           count(*) FILTER (ended) AS n_failed, count(*) FILTER (NOT ended) AS n_open
    FROM spells
    GROUP BY ALL
), exposed AS (
    SELECT *, (sum(n_failed + n_open) OVER (PARTITION BY group_name ORDER BY n_days DESC))::BIGINT AS n_at_risk
    FROM lengths
)
SELECT group_name, n_days, n_at_risk, n_failed, n_open,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY group_name ORDER BY n_days) AS survival
FROM exposed
