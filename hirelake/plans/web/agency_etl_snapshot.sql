WITH records AS (SELECT * FROM ${file_postings} WHERE feed = 'agency')
SELECT row_number() OVER (ORDER BY path, pos) AS id, title, company, location, contract_type, description, url,
    source, scraped_at, skills
FROM ${cleaned_records}
