-- uses: silver_listings
SELECT run_id, operation, city, count(*) AS listings, count(age) AS dated, quantile_cont(age, 0.5) AS median_age_days,
    quantile_cont(age, 0.9) AS p90_age_days, max(age)::INTEGER AS max_age_days
FROM (SELECT *, scraped_at::DATE - updated_on AS age FROM silver_listings)
GROUP BY ALL
