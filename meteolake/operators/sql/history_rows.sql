-- The silver data columns of history documents from each origin, per weather condition.
-- uses: history_hours
SELECT
    * EXCLUDE (unrounded, weather),
    generate_subscripts(weather, 1)::INTEGER - 1 AS condition_position,
    unnest(weather)['main'] AS condicion_clima_principal,
    unnest(weather)['description'] AS descripcion_clima
FROM history_hours
