-- uses: label_day_type
SELECT ciudad, pais, fecha_analisis, promedio_potencial, tipo_dia, descripcion_clima FROM label_day_type
