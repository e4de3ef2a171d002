-- In these patterns, a tilde stands for the Unicode white space characters.
WITH captured AS (
    SELECT record_id, nullif(nullif(salary, ''), 'Salaire non disponible') AS stated, coalesce(
        nullif(regexp_extract(lower(salary), replace(
            'salaire[~]*:[~]*(\d[\d~.,]*(?:[àa][~]*\d[\d~.,]*)?(?:k[~]*€|€|euros)'
            || '(?:[~]*(?:brut|net|par mois|par an|annuel|mensuel))?)', '~', '\t-\r\x85\pZ'), 1), ''),
        nullif(regexp_extract(lower(salary), replace(
            '[\d~,.]+[àa-][\d~,.]+(?:k[~]*€|€|euros|k)', '~', '\t-\r\x85\pZ')), ''),
        nullif(regexp_extract(lower(salary), replace('[\d~,.]+(?:k[~]*€|€|euros|k)', '~', '\t-\r\x85\pZ')), '')
    ) AS capture
    FROM ${distinct_records}
), trimmed AS (
    SELECT *, regexp_replace(coalesce(capture, stated), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS wording,
        regexp_extract(
            regexp_extract(capture, replace('(\d+[~.,]?\d*)[~]*k', '~', '\t-\r\x85\pZ'), 1), '^(\d+[.,]?\d*)\D?$', 1
        ) AS thousands
    FROM captured
)
SELECT record_id,
    if(
        thousands <> '' AND NOT regexp_matches(wording, ' à |-'),
        trunc(replace(thousands, ',', '.')::DECIMAL(38, 12) * 1000)::VARCHAR || ' €',
        wording
    ) AS salary_text
FROM trimmed
