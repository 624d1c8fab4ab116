-- uses: judged_responses
SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS responses,
    count(*) FILTER (outcome = 'no_response') AS no_response,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome IN ('empty_body', 'bad_json')) AS bad_bodies,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    accepted < responses / 2 AS alert
FROM judged_responses
GROUP BY hour_start
