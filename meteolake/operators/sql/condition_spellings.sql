WITH counted AS (
    SELECT descripcion_clima, count(*) AS row_count FROM readings WHERE trim(descripcion_clima, ' ') <> '' GROUP BY ALL
)
SELECT
    *,
    first_value(descripcion_clima) OVER (same ORDER BY row_count DESC, descripcion_clima) AS usual_descripcion_clima,
    count(*) OVER same AS spellings
FROM counted
WINDOW same AS (PARTITION BY lower(nfc_normalize(trim(descripcion_clima, ' '))))
