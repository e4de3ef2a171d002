-- Each sighting once, with its place and employer as plain text.
SELECT DISTINCT * REPLACE (entreprise.nom AS entreprise), lieu_travail.libelle AS lieu
FROM api_offers
