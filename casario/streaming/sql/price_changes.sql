-- uses: parsed_bronze
SELECT listing_id, scraped_at AS changed_at, run_id,
    lag(price_eur) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS old_price_eur, price_eur AS new_price_eur
FROM parsed_bronze
WHERE has_real_id AND price_eur IS NOT NULL
QUALIFY old_price_eur <> new_price_eur
