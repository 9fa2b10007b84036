-- Shared prefix: one document per business (smallest oid among valid rows).
WITH valid AS (
  SELECT oid, doc, json_extract_string(doc, '$.business_id') AS business_id
  FROM business_docs
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.business_id') = 'VARCHAR'
), businesses AS (
  SELECT business_id, arg_min(doc, oid) AS doc FROM valid GROUP BY business_id
), flags AS (
  SELECT business_id, doc,
         coalesce(json_type(doc, '$.categories') = 'ARRAY'
                  AND list_contains(json_extract_string(doc, '$.categories[*]'), 'Restaurants'), false) AS by_category,
         coalesce(json_type(doc, '$.attributes') = 'OBJECT' AND (
           json_exists(doc, '$.attributes.DogsAllowed') OR json_exists(doc, '$.attributes.DriveThru')
           OR json_exists(doc, '$.attributes.GoodForMeal') OR json_exists(doc, '$.attributes.HappyHour')
           OR json_exists(doc, '$.attributes.RestaurantsAttire') OR json_exists(doc, '$.attributes.RestaurantsCounterService')
           OR json_exists(doc, '$.attributes.RestaurantsDelivery') OR json_exists(doc, '$.attributes.RestaurantsGoodForGroups')
           OR json_exists(doc, '$.attributes.RestaurantsPriceRange2') OR json_exists(doc, '$.attributes.RestaurantsReservations')
           OR json_exists(doc, '$.attributes.RestaurantsTableService') OR json_exists(doc, '$.attributes.RestaurantsTakeOut')), false)
           AS by_attribute
  FROM businesses
)
