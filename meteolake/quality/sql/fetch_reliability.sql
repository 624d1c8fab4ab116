-- uses: judged_responses
WITH scheduled AS (
    SELECT
        place_query, run_at,
        bool_or(outcome = 'accepted') AS worked, bool_or(outcome = 'accepted' AND attempt = 1) AS at_once
    FROM judged_responses
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (worked) OVER (PARTITION BY place_query ORDER BY run_at) AS successes FROM scheduled
), outages AS (
    SELECT place_query, count(*) AS length, min(run_at) AS outage_start
    FROM numbered
    WHERE NOT worked
    GROUP BY place_query, successes
    QUALIFY row_number() OVER (PARTITION BY place_query ORDER BY count(*) DESC, min(run_at)) = 1
)
SELECT
    place_query,
    count(*) AS runs,
    count(*) FILTER (at_once) AS first_try,
    count(*) FILTER (worked AND NOT at_once) AS recovered,
    count(*) FILTER (NOT worked) AS failed,
    coalesce(length, 0) AS longest_outage,
    outage_start,
    max(run_at) FILTER (worked) AS last_success
FROM scheduled LEFT JOIN outages USING (place_query)
GROUP BY ALL
