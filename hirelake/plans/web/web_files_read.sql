SELECT * EXCLUDE (feed) FROM ${file_postings} WHERE feed = 'web'
