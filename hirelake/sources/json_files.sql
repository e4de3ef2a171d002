-- The stored files, with the content as `doc` where it is valid JSON.
SELECT *, regexp_extract(path, '[^/]*$') AS file_name, try_cast(content AS JSON) AS doc
FROM lake_files
