SELECT *, temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje AS potencial_energetico FROM readings
