-- uses: delivered_current
SELECT
    * EXCLUDE (landed_at),
    if(
        max(landed_at) OVER (PARTITION BY ciudad, fecha_analisis) >= TIMESTAMPTZ '2024-03-30 00:00:00Z',
        TIMESTAMPTZ '2024-04-05 00:00:00Z',
        TIMESTAMPTZ '2024-03-30 00:00:00Z'
    ) AS fecha_procesamiento_pipeline,
    'WeatherAPI_DirectFetch' AS fuente_dato
FROM delivered_current
