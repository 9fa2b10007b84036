SELECT 'DogsAllowed' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.DogsAllowed')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.DogsAllowed') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.DogsAllowed') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.DogsAllowed')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'DriveThru' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.DriveThru')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.DriveThru') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.DriveThru') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.DriveThru')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'GoodForMeal' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.GoodForMeal')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.GoodForMeal') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.GoodForMeal') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.GoodForMeal')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'HappyHour' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.HappyHour')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.HappyHour') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.HappyHour') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.HappyHour')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsAttire' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsAttire')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsAttire') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsAttire') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsAttire')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsCounterService' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsCounterService')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsCounterService') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsCounterService') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsCounterService')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsDelivery' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsDelivery')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsDelivery') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsDelivery') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsDelivery')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsGoodForGroups' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsGoodForGroups')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsGoodForGroups') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsGoodForGroups') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsGoodForGroups')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsPriceRange2' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsPriceRange2')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsPriceRange2') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsPriceRange2') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsPriceRange2')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsReservations' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsReservations')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsReservations') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsReservations') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsReservations')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsTableService' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsTableService')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTableService') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTableService') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsTableService')::VARCHAR = 'true') AS is_true
FROM flags
UNION ALL
SELECT 'RestaurantsTakeOut' AS attribute,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_exists(doc, '$.attributes.RestaurantsTakeOut')) AS present,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTakeOut') <> 'NULL') AS not_null,
       count(*) FILTER (WHERE json_type(doc, '$.attributes') = 'OBJECT' AND json_type(doc, '$.attributes.RestaurantsTakeOut') = 'BOOLEAN'
                        AND json_extract(doc, '$.attributes.RestaurantsTakeOut')::VARCHAR = 'true') AS is_true
FROM flags
