SELECT path,
    CASE
        WHEN held.store IS NULL THEN 'uploaded'
        WHEN sent.store IS NULL THEN 'kept'
        WHEN sent.content IS NOT DISTINCT FROM held.content THEN 'unchanged'
        ELSE 'replaced'
    END AS action,
    strlen(if(sent.store IS NULL, held.content, sent.content)) AS size_bytes,
    sha256(if(sent.store IS NULL, held.content, sent.content)) AS sha256
FROM (SELECT * FROM lake_files WHERE store = 'local') AS sent
FULL JOIN (SELECT * FROM lake_files WHERE store = 'remote') AS held USING (path)
