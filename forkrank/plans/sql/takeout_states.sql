SELECT count(*) AS total,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsTakeOut')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTakeOut') NOT IN ('NULL')) AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTakeOut') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsTakeOut')::VARCHAR = 'true') AS is_true,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTakeOut') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsTakeOut')::VARCHAR = 'false') AS is_false
FROM flags
