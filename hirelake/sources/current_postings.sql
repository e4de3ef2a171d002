-- The last record of each posting url.
SELECT * FROM web_postings
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY record_id DESC) = 1
