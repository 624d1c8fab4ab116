-- uses: source_difference
SELECT * RENAME ("API" AS "Potencial_Observado", "Model" AS "Potencial_Predicho") FROM source_difference
