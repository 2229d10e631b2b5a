SELECT run_id, url, false AS added FROM seen_links
UNION
SELECT run_id, url, true FROM detail_pages ANTI JOIN seen_links USING (run_id, url) WHERE html IS NOT NULL
