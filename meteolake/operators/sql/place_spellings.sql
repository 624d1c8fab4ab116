WITH counted AS (
    SELECT ciudad, pais, count(*) AS row_count FROM readings WHERE trim(ciudad, ' ') <> '' GROUP BY ALL
)
SELECT
    *,
    first_value(ciudad) OVER (place ORDER BY row_count DESC, ciudad) AS usual_ciudad,
    count(*) OVER place AS spellings
FROM counted
WINDOW place AS (PARTITION BY lower(nfc_normalize(trim(ciudad, ' '))), pais)
