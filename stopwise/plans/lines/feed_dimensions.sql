SELECT 'company' AS dimension, company_code AS code, company AS caption FROM itinerary_sections
UNION SELECT 'category', category_code, category FROM itinerary_sections
UNION SELECT 'itinerary', itinerary_id, itinerary FROM itinerary_sections
