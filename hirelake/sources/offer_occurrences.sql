-- The offers with an id in the relation `files`.
WITH entries AS (
    SELECT store, path, file_name, unnest(offers) AS offer, generate_subscripts(offers, 1) - 1 AS pos
    FROM (SELECT *, json_extract(doc, '$.resultats[*]') AS offers FROM files)
)
SELECT store, path, offer ->> '$.id' AS id, file_name, pos::INTEGER AS pos,
    offer ->> '$.intitule' AS intitule,
    offer ->> '$.description' AS description,
    offer ->> '$.dateCreation' AS date_creation,
    offer ->> '$.dateActualisation' AS date_actualisation,
    offer ->> '$.lieuTravail.libelle' AS lieu,
    offer ->> '$.entreprise.nom' AS entreprise,
    offer ->> '$.typeContrat' AS type_contrat,
    if(json_type(offer, '$.salaire') = 'OBJECT', offer ->> '$.salaire.libelle', offer ->> '$.salaire') AS salaire,
    offer ->> '$.origineOffre.urlOrigine' AS url_origine,
    list_filter(offer ->> '$.competences[*].libelle', lambda label: label IS NOT NULL) AS competences
FROM entries
WHERE (offer ->> '$.id') <> ''
