WITH located AS (
    SELECT
        sales_order_id,
        string_split(incoterm_clean, ' ') AS words,
        if(incoterm_code IS NULL, 1, coalesce(list_position(words, incoterm_code), 0)) AS skipped,
        words[skipped + 1:] AS place,
        nullif(array_to_string(place, ' '), '') AS location_raw
    FROM ${incoterm_codes}
),
translated AS (
    SELECT *,
        CASE WHEN location_raw NOT IN ('NAN', 'NAT', 'NONE', 'NULL') THEN
            list_transform(place, lambda word: CASE
                WHEN word IN ('ESPANA', 'ESPANYA', 'ESPAFA') THEN 'SPAIN'
                WHEN word = 'DESTINO' THEN 'DESTINATION'
                ELSE word
            END)
        END AS english
    FROM located
),
judged AS (
    SELECT *,
        list_has_any(english, [
            'SPAIN', 'MADRID', 'VALENCIA', 'NAVARRA', 'CUENCA', 'ALBACETE', 'VALLADOLID', 'LEON',
            'GALICIA', 'SORIA', 'GUADALAJARA', 'MIAJADAS', 'TABERNAS', 'JUMILLA', 'MURCIA',
            'BARAJAS', 'TORDESILLAS', 'CABRERIZA', 'NIJAR', 'CARRION', 'MARCHAMALO', 'HUERTA',
            'CARMONA', 'CARMON', 'PENARR'
        ]) AS is_domestic
    FROM translated
)
SELECT
    sales_order_id,
    location_raw,
    array_to_string(english, ' ') AS location_normalized,
    CASE is_domestic WHEN true THEN 'SPAIN' WHEN false THEN 'OTHER_OR_UNKNOWN' END AS region,
    is_domestic,
    english IS NOT NULL AS has_location
FROM judged
