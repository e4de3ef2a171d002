-- Each scraped record once.
SELECT DISTINCT * FROM web_postings
