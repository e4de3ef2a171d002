"""Input table schemas and constants shared across tables."""

API_SOURCE = "PUBLIC_API"
BOARD_SOURCE = "JOB_BOARD"
AGENCY_SOURCE = "PUBLIC_AGENCY"

# Placeholder strings that the scraper writes for missing values.
PLACEHOLDERS = {
    "title": "Titre non disponible",
    "company": "Entreprise non disponible",
    "location": "Lieu non disponible",
    "contract_type": "Type de contrat non disponible",
    "description": "Description non disponible",
    "category": "Secteur non disponible",
    "experience": "Expérience non spécifiée",
    "salary": "Salaire non disponible",
    "publication_date": "Date non disponible",
}

# Default label in reports for API offers with no employer or location.
UNSPECIFIED = "Non spécifié"

# Fields of a raw scraped posting; all are strings.
POSTING_FIELDS = ("url", *PLACEHOLDERS, "source", "scraped_at")

# Fields of a cleaned posting that are stored in the warehouse.
JOB_FIELDS = (
    "title",
    "company",
    "location",
    "contract_type",
    "description",
    "url",
    "source",
    "scraped_at",
)

WAREHOUSE_TABLES = ("jobs", "skills", "job_skills")

TABLE_SCHEMAS = {
    "api_offers": """
        sighting_id bigint, run_id bigint, request_id bigint, file_name string, page_no int, pos int,
        fetched_at timestamp, id string, intitule string, description string, date_creation string,
        date_actualisation string, lieu_travail struct<libelle: string, latitude: double, longitude: double>,
        entreprise struct<nom: string>, type_contrat string, type_contrat_libelle string,
        experience_libelle string, salaire string, competences array<struct<libelle: string>>,
        origine_offre struct<url_origine: string>
    """,
    "web_postings": """
        record_id bigint, search_query string, search_location string, collected_at timestamp, url string,
        title string, company string, location string, contract_type string, description string,
        category string, experience string, salary string, publication_date string, source string,
        scraped_at string
    """,
    "lake_files": "file_id bigint, store string, path string, modified_at timestamp, content string",
    "search_pages": """
        page_id bigint, crawl_id bigint, search_query string, search_location string, page_no int,
        url string, fetched_at timestamp, html string
    """,
    "job_pages": "page_id bigint, crawl_id bigint, url string, fetched_at timestamp, html string",
    "layout_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "page_selectors": "selector_id bigint, field string, selector string",
    "jobs": """
        id bigint, title string, company string, location string, contract_type string, description string,
        url string, source string, scraped_at timestamp, created_at timestamp
    """,
    "job_skills": "job_id bigint, skill_id bigint",
    "skills": "id bigint, name string, category string, created_at timestamp",
    "skill_terms": "term_id bigint, term string, kind string",
    "search_requests": """
        request_id bigint, sector string, keywords string, location string, distance int,
        latitude double, longitude double
    """,
    "check_runs": """
        check_run_id bigint, checked_at timestamp,
        checks array<struct<name: string, status: string, details: string>>
    """,
}
