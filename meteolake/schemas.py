"""Schemas for the lake's documents, tables and reports. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` into one struct type, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


CURRENT_DOCUMENT = struct(
    location=struct(name=STRING, region=STRING, country=STRING, lat=DOUBLE, lon=DOUBLE),
    current=struct(
        last_updated=STRING,
        temp_c=DOUBLE,
        humidity=INT,
        pressure_mb=DOUBLE,
        condition=struct(text=STRING),
    ),
)

HISTORY_DOCUMENT = struct(
    dt_iso=STRING,
    city_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    main=struct(temp=DOUBLE, humidity=LONG, pressure=LONG),
    weather=ArrayType(struct(main=STRING, description=STRING)),
)

DELIVERY = struct(doc_id=LONG, landed_at=TIMESTAMP)

ARCHIVED_FILE = struct(
    file_id=LONG, file_name=STRING, landed_at=TIMESTAMP, content=STRING
)

RESPONSE = struct(
    response_id=LONG,
    place_query=STRING,
    run_at=TIMESTAMP,
    attempt=INT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

SILVER = struct(
    ciudad=STRING,
    region=STRING,
    pais=STRING,
    latitud=DOUBLE,
    longitud=DOUBLE,
    fecha_hora_medicion=TIMESTAMP,
    fecha_analisis=DATE,
    temperatura_celsius=DOUBLE,
    humedad_porcentaje=INT,
    presion_milibares=DOUBLE,
    descripcion_clima=STRING,
    fecha_procesamiento_pipeline=TIMESTAMP,
    fuente_dato=STRING,
)

# Silver schema plus the source document ID, for row-level lineage.
TRACED_SILVER = concat(struct(doc_id=LONG), SILVER)

HISTORY_SILVER = struct(
    fecha_hora_utc=TIMESTAMP,
    fecha_analisis=DATE,
    ciudad=STRING,
    latitud=DOUBLE,
    longitud=DOUBLE,
    temperatura_celsius=DOUBLE,
    humedad_porcentaje=LONG,
    presion_hpa=LONG,
    condicion_clima_principal=STRING,
    descripcion_clima=STRING,
    fecha_procesamiento_pipeline=TIMESTAMP,
)

TRACED_HISTORY = concat(struct(file_id=LONG), HISTORY_SILVER)

BEST_WORST_DAYS = struct(
    ciudad=STRING,
    pais=STRING,
    fecha_analisis=DATE,
    promedio_potencial=DOUBLE,
    tipo_dia=STRING,
    descripcion_clima=STRING,
)

CLIMATE_POTENTIAL = struct(
    descripcion_clima=STRING,
    pais_clima=STRING,
    potencial_promedio_por_clima=DOUBLE,
    min_potencial_observado=DOUBLE,
)

PREDICTION_COMPARISON = struct(
    ciudad=STRING,
    pais=STRING,
    fecha_analisis=DATE,
    Potencial_Observado=DOUBLE,
    Potencial_Predicho=DOUBLE,
    diferencia_observado_vs_prediccion=DOUBLE,
)
