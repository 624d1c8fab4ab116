-- Every place with each other place within 50 km.
-- uses: place_positions
SELECT own.ciudad, own.pais, other.ciudad AS other_ciudad, other.pais AS other_pais
FROM place_positions AS own
JOIN place_positions AS other ON (own.ciudad, own.pais) <> (other.ciudad, other.pais)
WHERE sin(radians(other.latitud - own.latitud) / 2) ** 2
    + cos(radians(own.latitud)) * cos(radians(other.latitud)) * sin(radians(other.longitud - own.longitud) / 2) ** 2
    <= sin(50 / 6371 / 2) ** 2
