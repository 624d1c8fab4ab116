-- The sound observed readings that have a day.
-- uses: sound_readings
SELECT * FROM sound_readings WHERE fuente_dato = 'API' AND fecha_analisis IS NOT NULL
