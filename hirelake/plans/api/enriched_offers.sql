-- The relation `offers` with clean texts, days, salary, yearly pay, classes and keywords.
WITH cleaned AS (
    SELECT *, lower(salaire) AS pay_text, lower(type_contrat) AS contract_text, lower(description) AS prose,
        [
            trim(regexp_replace(regexp_replace(text, '<[^>\n]*>', ' ', 'g'), '[\t-\r\x85\pZ]+', ' ', 'g'))
            FOR text IN [intitule, description, lieu, entreprise]
        ] AS texts,
        [
            try_cast(replace(regexp_replace(amount, '[^0-9.,]', '', 'g'), ',', '.') AS DOUBLE)
            FOR amount IN regexp_extract_all(
                lower(salaire), '(\d[\t-\r\x85\pZ\d]*[\d,.]*)[\t-\r\x85\pZ]*(?:[€$£]|euro)', 1
            )
        ] AS amounts
    FROM offers
), derived AS (
    SELECT * REPLACE (
            try_cast(regexp_extract(date_creation, '^\d{4}-\d\d-\d\d') AS DATE) AS date_creation,
            try_cast(regexp_extract(date_actualisation, '^\d{4}-\d\d-\d\d') AS DATE) AS date_actualisation
        ),
        texts[1] AS intitule_clean, texts[2] AS description_clean, texts[3] AS lieu_clean,
        texts[4] AS entreprise_clean,
        amounts[1] AS min_salary,
        if(amounts[1] IS NULL, NULL, amounts[2]) AS max_salary,
        CASE
            WHEN regexp_matches(pay_text, 'annuel|par an') THEN 'yearly'
            WHEN regexp_matches(pay_text, 'mensuel|par mois') THEN 'monthly'
            WHEN regexp_matches(pay_text, 'horaire|de l''heure') THEN 'hourly'
            WHEN pay_text <> '' THEN 'monthly'
        END AS salary_periodicity,
        CASE WHEN contains(pay_text, '£') THEN 'GBP' WHEN contains(pay_text, '$') THEN 'USD' ELSE 'EUR' END AS currency,
        CASE
            WHEN contract_text IS NULL THEN 'UNKNOWN'
            WHEN regexp_matches(contract_text, 'cdi') THEN 'CDI'
            WHEN regexp_matches(contract_text, 'cdd') THEN 'CDD'
            WHEN regexp_matches(contract_text, 'intérim|interim') THEN 'INTERIM'
            WHEN regexp_matches(contract_text, 'apprentissage') THEN 'APPRENTICESHIP'
            WHEN regexp_matches(contract_text, 'stage') THEN 'INTERNSHIP'
            WHEN regexp_matches(contract_text, 'freelance|indépendant') THEN 'FREELANCE'
            WHEN regexp_matches(contract_text, 'temps partiel') THEN 'PART_TIME'
            WHEN regexp_matches(contract_text, 'temps plein') THEN 'FULL_TIME'
            ELSE 'OTHER'
        END AS contract_type_std,
        CASE
            WHEN regexp_matches(prose, 'débutant|junior|0-2 ans|0 à 2 ans') THEN 'ENTRY'
            WHEN regexp_matches(prose, 'confirmé|2-5 ans|2 à 5 ans|3 ans') THEN 'MID'
            WHEN regexp_matches(prose, 'senior|5-10 ans|5 à 10 ans|expérimenté') THEN 'SENIOR'
            WHEN regexp_matches(prose, 'expert|\+ de 10 ans|plus de 10 ans') THEN 'EXPERT'
            ELSE 'NOT_SPECIFIED'
        END AS experience_level,
        -- In lower-case text, a capital B marks each word boundary.
        regexp_replace(lower(texts[2]), '[\pL\pN_]+', 'B\0B', 'g') AS marked
    FROM cleaned
), searched AS (
    SELECT *, [
        keyword FOR keyword IN [
            'python', 'java', 'javascript', 'c++', 'c#', 'php', 'ruby', 'swift', 'django', 'flask', 'spring',
            'react', 'angular', 'vue', 'laravel', 'sql', 'postgresql', 'mysql', 'mongodb', 'oracle', 'sqlite',
            'aws', 'azure', 'gcp', 'cloud', 'data science', 'machine learning', 'deep learning', 'ai', 'big data',
            'devops', 'docker', 'kubernetes', 'jenkins', 'git', 'ci/cd'
        ] IF contains(marked, 'B' || trim(regexp_replace(keyword, '[a-z]+', 'B\0B', 'g'), 'B') || 'B')
    ] AS extracted_keywords
    FROM derived
)
SELECT *, len(extracted_keywords)::INTEGER AS keyword_count,
    list_contains(extracted_keywords, 'python')::INTEGER AS has_python,
    list_contains(extracted_keywords, 'java')::INTEGER AS has_java,
    list_contains(extracted_keywords, 'javascript')::INTEGER AS has_javascript,
    list_contains(extracted_keywords, 'sql')::INTEGER AS has_sql,
    list_contains(extracted_keywords, 'aws')::INTEGER AS has_aws,
    list_contains(extracted_keywords, 'machine learning')::INTEGER AS has_machine_learning,
    CASE WHEN currency = 'EUR' AND min_salary > 0 THEN
        coalesce((min_salary + max_salary) / 2, min_salary)
        * CASE salary_periodicity WHEN 'yearly' THEN 1 WHEN 'monthly' THEN 12 ELSE 1820 END
    END AS pay
FROM searched
