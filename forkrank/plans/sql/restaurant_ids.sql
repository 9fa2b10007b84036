SELECT business_id FROM flags WHERE by_category OR by_attribute
