-- uses: current_listings
SELECT operation, property_type, city, count(*) AS listings,
    if(listings >= 10 AND count(DISTINCT area_m2) > 1, regr_intercept(ln(price_eur), ln(area_m2)), NULL) AS intercept,
    if(listings >= 10 AND count(DISTINCT area_m2) > 1, regr_slope(ln(price_eur), ln(area_m2)), NULL) AS elasticity
FROM current_listings
WHERE price_eur IS NOT NULL AND area_m2 IS NOT NULL
GROUP BY operation, property_type, city
