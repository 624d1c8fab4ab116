"""Column names and label values used in the lake.

Stored tables and published reports use Spanish names. Code refers to them through these constants.
"""

# Silver readings.
CITY = "ciudad"
REGION = "region"
COUNTRY = "pais"
LATITUDE = "latitud"
LONGITUDE = "longitud"
MEASURED_AT = "fecha_hora_medicion"
DAY = "fecha_analisis"
TEMPERATURE = "temperatura_celsius"
HUMIDITY = "humedad_porcentaje"
PRESSURE = "presion_milibares"
CONDITION = "descripcion_clima"
LOADED_AT = "fecha_procesamiento_pipeline"
SOURCE = "fuente_dato"

# Silver columns specific to the history feed.
HISTORY_TIME = "fecha_hora_utc"
HISTORY_PRESSURE = "presion_hpa"
CONDITION_CLASS = "condicion_clima_principal"

# Partition column for tables maintained by upserts.
UTC_DAY = "dia_utc"

# Gold reports.
POTENTIAL = "potencial_energetico"
DAILY_MEAN = "promedio_potencial"
DAY_TYPE = "tipo_dia"
CLIMATE_COUNTRY = "pais_clima"
CLIMATE_MEAN = "potencial_promedio_por_clima"
CLIMATE_MIN = "min_potencial_observado"
CLIMATE_MAX = "max_potencial_observado"
OBSERVED_POTENTIAL = "Potencial_Observado"
PREDICTED_POTENTIAL = "Potencial_Predicho"
DIFFERENCE = "diferencia_observado_vs_prediccion"

# Values of SOURCE.
OBSERVED = "API"
PREDICTED = "Model"
CURRENT_FEED = "WeatherAPI_DirectFetch"
HISTORY_FEED = "HistoryExport"

# Values of DAY_TYPE.
BEST_DAY = "MAXIMO_POTENCIAL"
WORST_DAY = "MINIMO_POTENCIAL"

# Places have no surrogate id and use the composite key (city, country).
PLACE = (CITY, COUNTRY)
PLACE_DAY = (*PLACE, DAY)
POSITION = (LATITUDE, LONGITUDE)
CITY_DAY = (CITY, DAY)
