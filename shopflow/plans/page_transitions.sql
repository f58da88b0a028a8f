-- uses: log_records
SELECT last_page_id, page_id, count(*) AS transitions FROM pages
WHERE last_page_id IS NOT NULL AND last_page_id <> '' GROUP BY 1, 2
