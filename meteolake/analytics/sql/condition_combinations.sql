WITH listed AS (
    SELECT
        doc_id, unnest(weather)['description'] AS condition,
        CASE WHEN docs.main['temp'] BETWEEN -90 AND 60 AND docs.main['humidity'] BETWEEN 0 AND 100
            THEN docs.main['temp'] - 0.1::DOUBLE * docs.main['humidity'] END AS potential
    FROM history_docs AS docs
), members AS (
    SELECT *, count(*) OVER (PARTITION BY condition) AS support, count(DISTINCT doc_id) OVER () AS total
    FROM (SELECT DISTINCT * FROM listed WHERE condition IS NOT NULL)
)
SELECT
    a.condition AS condition_a, b.condition AS condition_b,
    count(*) AS documents,
    count(*) * max(a.total) / (max(a.support) * max(b.support)) AS lift,
    avg(a.potential) AS mean_potential
FROM members AS a JOIN members AS b ON a.doc_id = b.doc_id AND a.condition < b.condition
GROUP BY ALL
