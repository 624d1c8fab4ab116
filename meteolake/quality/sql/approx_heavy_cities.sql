SELECT ciudad, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM readings
WHERE ciudad IS NOT NULL
GROUP BY ciudad
QUALIFY 500 * estimated_rows >= total_rows
