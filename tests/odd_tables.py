"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys and unusual text.

All data is synthetic, including the deliberately corrupted files and pages.
"""

import json
from datetime import timedelta
from random import Random

from hirelake.schemas import PLACEHOLDERS
from tests.helpers import at

TITLES = [
    "Data Engineer",
    "Data Engineer",
    " data  ENGINEER ",
    "Développeur C++ (H/F)",
    "Développeur c (h-f)",
    "<b>Chef</b> de projet",
    "",
    " ",
    None,
    "é" * 255,
    "é" * 256,
    "🚲" * 200,
    '#1, "lead"',
    "Œuvre",
]
COMPANIES = [
    "Acme",
    "Acme",
    " ACME ",
    "Àcmé",
    "Zèbre & Fils",
    "",
    " ",
    None,
    "x" * 300,
    "\U0001d400lpha",
    "￮",
]
PLACES = [
    "69 - Lyon",
    "69 - Lyon",
    "Lyon",
    " 75  -  Paris ",
    "A - B - C",
    " - Nice",
    "75001",
    "Île-de-France",
    "",
    None,
]
CONTRACTS = [
    "CDI",
    "cdd puis CDI",
    "Intérim",
    "INTERIM",
    "indépendant",
    "Volontariat international",
    " part-time",
    "été",
    "Apprentissage",
    "temps plein",
    "",
    None,
    "c" * 51,
]
DESCRIPTIONS = [
    "Python, SQL Server et Power BI; react native. Anglais courant, 13 ans",
    "c++17, c++ et C#9, asp.net, .net seul; délai, j'ai; expertise",
    "machine<br>learning <a\nhref=java> big data, CI/CD; SENIOR",
    "\U0001d400python pythoń java² _sql 🚲aws🚲 français langue étrangère",
    'Ligne 1\r\nLigne "2", \\ fin\rretour\n',
    "  <p></p>  ",
    "data engineer " * 20 + "junior",
    "data engineer " * 20 + "senior",
    " \n",
    "",
    None,
]
SALARIES = [
    "Mensuel de 2500.0 Euros à 3000.0 Euros",
    "De 30 000 € à 35 000 € par an",
    "1.234,56 € ou 2000 €",
    "2000 euros ou 1.234,5 euros",
    "12,5€ de l'heure",
    "$60500 annuel",
    "2500£ ou 3000$",
    "0 €",
    "45k€",
    "1,5K par mois",
    "Salaire : 69 à 74 k€ brut",
    "40-45K€",
    "Fixe, 31.5 K",
    "1 5k",
    "2,k",
    "0,0004k",
    "4,35 k €",
    " Selon Profil ",
    " ",
    "",
    None,
]
DATES = [
    "2025-03-09T02:30:00",
    "2025-3-9 2:3:4.5+02:00",
    "2025-01-31T23:59:59.123456Z",
    "31/12/2024",
    "1/2/2025 3:4:5",
    "31/02/2025",
    "2025-02-30",
    "2025-01-01T24:00:00",
    "2025-01-01T10:00",
    " 2025-01-01",
    "2025-01-01\n",
    "1899-12-31",
    "il y a 2 semaines",
    "Publiée IL Y A 1 an",
    "il y a 1000 jours",
    "hier",
    "",
    None,
]
URLS = [
    *(
        f"https://www.jobboard.example/fr/companies/acme/jobs/poste-{n}_lyon"
        for n in range(25)
    ),
    "https://EMPLOI-PUBLIC.example/1",
    "https://x.example/a",
    "https://x.example/a ",
    "u" * 513,
    "",
    None,
    None,
]
KEYWORDS = ["data engineer", "DATA", "c++", "100%_x", "a 20250101", "junior", "", None]
TERMS = [
    ("SQL Server", "tech"),
    ("sql", "tech"),
    ("bi", "tech"),
    ("power bi", "tech"),
    ("react", "tech"),
    ("react native", "tech"),
    ("c++", "tech"),
    ("c#", "tech"),
    (".net", "tech"),
    ("python", "tech"),
    ("", "tech"),
    ("Python", "tech"),
    ("aws", "tech"),
    ("java", "other"),
    ("disponible", "tech"),
    ("anglais", "language"),
    ("français", "language"),
    ("français langue", "language"),
    ("langue étrangère", "language"),
    ("server", "language"),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "3",
    '"text"',
    "<html>",
    '{"resultats": [{"id": "cut',
    "{} {}",
    "{}, {}",
    "[] x",
    "{'jobs': []}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    jobs = _random_jobs(rng)
    skills = [
        {
            "id": 3 * n + 1,
            "name": name,
            "category": rng.choice([None, "outil", "c" * 51]),
        }
        for n, name in enumerate(
            ["sql", "python", "Python", "é", "retired", "anglais", "sql "]
        )
    ]
    job_ids = [job["id"] for job in jobs] + list(range(200, 260))
    skill_ids = [*range(1, 40, 3)]
    job_skill_pairs = {(rng.choice(job_ids), rng.choice(skill_ids)) for _ in range(400)}
    return {
        "api_offers": _add_duplicates(
            rng, [_random_sighting(rng, n) for n in range(500)]
        ),
        "web_postings": _add_duplicates(
            rng, [_random_posting_record(rng, n) for n in range(300)]
        ),
        "lake_files": _files(rng),
        "search_pages": [_random_search_page(rng, n) for n in range(60)],
        "job_pages": [_random_posting_page(rng, n) for n in range(400)],
        "jobs": jobs,
        "skills": skills,
        "job_skills": [
            {"job_id": job_id, "skill_id": skill_id}
            for job_id, skill_id in sorted(job_skill_pairs)
        ],
        "skill_terms": [
            {"term_id": n, "term": term, "kind": kind}
            for n, (term, kind) in enumerate(TERMS)
        ][::-1],
        "search_requests": [_random_request(rng, n) for n in range(40)],
        "check_runs": [_random_check_run(rng, n) for n in range(40)],
        "layout_pages": [_random_posting_page(rng, n) for n in range(40)],
        "page_selectors": [{"selector_id": 1, "field": "title", "selector": "h1"}],
    }


def _random_timestamp(rng: Random):
    """Return a timestamp near a boundary: midnight, a DST transition, or a gap of exactly 14 or 60 days."""
    base_time = (
        at("2025-03-09T02:30:00") if rng.random() < 0.3 else at("2025-04-01T00:00:00")
    )
    micros = rng.choice([0, 0, -1, 1, 400_000, -700_000, 1_000_000, 1_500_000])
    return base_time + timedelta(
        days=rng.choice([0, 0, 0, 1, 3, 14, 28, 60, 75, -45]), microseconds=micros
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=40) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _random_offer_id(rng: Random):
    return rng.choice(
        [
            "HOT",
            "HOT",
            None,
            "",
            " ",
            "hot",
            *(f"A{rng.randrange(90)}" for _ in range(8)),
        ]
    )


def _random_coordinates(rng: Random) -> dict:
    points = [
        (45.8, 4.8),
        (45.9, 4.9),
        (0.0, 179.99),
        (0.0, -179.99),
        (95.0, 4.8),
        (None, 4.8),
        (float("nan"), 1.0),
    ]
    return dict(zip(("latitude", "longitude"), rng.choice(points), strict=True))


def _random_sighting(rng: Random, sighting_id: int) -> dict:
    choice = rng.choice
    is_typical = rng.random() < 0.4
    return {
        "sighting_id": sighting_id,
        "run_id": choice([0, 0, 0, *range(12)]),
        "request_id": choice([1, 2, 3]),
        "file_name": choice(
            ["offers_é_p1.json", "offers_z_p1.json", "offers_Z_p2.json"]
        ),
        "page_no": choice([1, 2, 4, 5, 6, 9, 10, 12]),
        "pos": rng.randrange(5),
        "fetched_at": _random_timestamp(rng),
        "id": _random_offer_id(rng),
        "intitule": "Data Engineer" if is_typical else choice(TITLES),
        "description": DESCRIPTIONS[0] if is_typical else choice(DESCRIPTIONS),
        "date_creation": choice(DATES),
        "date_actualisation": choice(DATES),
        "lieu_travail": choice(
            [
                None,
                *(
                    {"libelle": choice(PLACES), **_random_coordinates(rng)}
                    for _ in range(9)
                ),
            ]
        ),
        "entreprise": (
            {"nom": "Acme"}
            if is_typical
            else choice([None, {"nom": choice(COMPANIES)}, {"nom": choice(COMPANIES)}])
        ),
        "type_contrat": "CDI" if is_typical else choice(CONTRACTS),
        "type_contrat_libelle": choice(CONTRACTS),
        "salaire": (
            f"{choice([20, 20, 20, *range(21, 30)])}00 €"
            if is_typical
            else choice(SALARIES)
        ),
        "competences": choice(
            [None, [], [None, {"libelle": None}], [{"libelle": choice(TITLES)}] * 2]
        ),
        "origine_offre": choice(
            [None, {"url_origine": ""}, {"url_origine": f"link{rng.randrange(25)}"}]
        ),
    }


def _random_posting(rng: Random) -> dict:
    values_by_field = {
        "title": ["Data Engineer"] * 10 + TITLES,
        "company": ["Acme"] * 10 + COMPANIES,
        "location": ["Lyon"] * 10 + PLACES,
        "contract_type": CONTRACTS,
        "description": DESCRIPTIONS,
        "category": ["Santé", "Conseil", "", None],
        "experience": ["12 ans", "> 10", "Débutant", "< 1 AN", "4 ans", "", None],
        "salary": SALARIES,
        "publication_date": DATES,
    }
    return {
        "url": rng.choice([URLS[0]] * 10 + URLS),
        **{
            name: rng.choice([*values, PLACEHOLDERS[name]])
            for name, values in values_by_field.items()
        },
        "source": rng.choice([None] * 8 + ["", "FEED", "s" * 51]),
        "scraped_at": rng.choice(DATES),
    }


def _random_posting_record(rng: Random, record_id: int) -> dict:
    search_fields = {
        "search_query": rng.choice(["data engineer", "data_engineer", "é/|", "", None]),
        "search_location": rng.choice(["Lyon", "", None]),
    }
    return {
        "record_id": record_id,
        **search_fields,
        "collected_at": _random_timestamp(rng),
        **_random_posting(rng),
    }


def _add_schema_drift(rng: Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.9} | {
        "unknown": [1, {"a": None}]
    }


def _random_api_payload(rng: Random) -> object:
    def random_offer() -> object:
        row = _random_sighting(rng, 0)
        fields = {
            **{
                name: row[name]
                for name in (
                    "id",
                    "intitule",
                    "description",
                    "entreprise",
                    "competences",
                )
            },
            "dateCreation": row["date_creation"],
            "lieuTravail": {"libelle": rng.choice(PLACES)},
            "typeContrat": row["type_contrat"],
            "salaire": rng.choice(
                [row["salaire"], {"libelle": row["salaire"]}, {}, '{"libelle": "9 €"}']
            ),
            "origineOffre": {"urlOrigine": "link"},
        }
        return (
            rng.choice([None, 7, '{"id": "text"}'])
            if rng.random() < 0.08
            else _add_schema_drift(rng, fields)
        )

    offers = [random_offer() for _ in range(rng.randrange(9))]
    envelope = {"resultats": offers}
    return rng.choice(
        [*[envelope] * 6, {"message": "error"}, {"resultats": "[]"}, [envelope]]
    )


def _random_posting_payload(rng: Random) -> object:
    postings = [
        (
            _add_schema_drift(rng, _random_posting(rng))
            if rng.random() < 0.9
            else rng.choice([None, 1])
        )
        for _ in range(5)
    ]
    metadata = {
        "query": "data",
        "location": None,
        "total_jobs": rng.choice([5, 5.0, 4, "4", None]),
    }
    single_posting = _add_schema_drift(rng, _random_posting(rng))
    envelope = {"metadata": metadata, "jobs": postings}
    return rng.choice(
        [envelope, {"jobs": postings}, postings, single_posting, {"jobs": []}, [], {}]
    )


def _files(rng: Random) -> list[dict]:
    date_stamps = [
        "20250101",
        "20250623",
        "20250630",
        "20250701",
        "20250299",
        "202501011",
        "20241231_20250102",
        "x",
    ]
    folders = [
        "raw/api",
        "raw/api",
        "raw/api/old",
        "raw/web",
        "raw/web/old",
        "raw/agency",
        "raw/apis",
    ]
    contents = {}
    for i in range(400):
        folder = rng.choice(folders)
        keywords = rng.choice(["all", "Data_Engineer", "c++", "a_20250101"])
        name = f"offers_{keywords}_{rng.choice(date_stamps)}{rng.choice(['_p1.json'] * 6 + ['.json', '_p1.JSON'])}"
        store = rng.choice(["local", "remote"])
        payload = (
            _random_api_payload(rng)
            if "api" in folder
            else _random_posting_payload(rng)
        )
        content = json.dumps(
            payload, indent=rng.choice([None, 2]), ensure_ascii=i % 2 == 0
        )
        is_corrupt = rng.random() < 0.2 or (store, folder) == ("remote", "raw/agency")
        contents[store, f"{folder}/{name}"] = (
            rng.choice(MALFORMED_JSON) if is_corrupt else f"\n {content}\n"
        )
    variants = (
        ("2024-05-01T10:00:00Z", ["sql", None, "sql"]),
        ("junk", "sql"),
        ("2024-02-03", None),
    )
    snapshot = [
        {
            "location": location,
            "contract_type": "CDI",
            "scraped_at": scraped_at,
            "skills": skills,
        }
        for location in PLACES
        for scraped_at, skills in variants
    ]
    contents["local", "processed/a/1.json"] = json.dumps([*snapshot, 5])
    contents["remote", "processed/a/1.json"] = json.dumps(snapshot[:2])
    contents["remote", "processed/b/2.json"] = "[1]"
    contents |= {
        (store, f"same/{content}"): content
        for store in ("local", "remote")
        for content in ("x", None)
    }
    return [
        {
            "file_id": file_id,
            "store": store,
            "path": path,
            "modified_at": at("2025-05-01T00:00:00"),
            "content": content,
        }
        for file_id, ((store, path), content) in enumerate(contents.items())
    ]


PAGE_PATHS = [
    "/fr/companies/acme-sas/jobs/data-engineer-h-f_paris_AB12",
    "/fr/companies/nice-co/jobs/stage-DATA--ops_75001",
    "/fr/companies/x/jobs/chef-a-LE-MANS-cdd_92320",
    "/fr/companies//jobs/_",
    "/fr/companies/y/jobs/tours",
    "/fr/companies/z/jobs/poste#postuler",
    "/fr/companies/d'été/jobs/vendeur",
]


def _random_search_page(rng: Random, page_id: int) -> dict:
    choice = rng.choice
    link_templates = [
        '<a href="{}">x</a>',
        "<A CLASS=card HREF={}>x",
        '<a title="a > b" href="{}?a=1&amp;copy=2#top">x</a>',
        '<a href="https://board.example{}">x</a>',
        '<a href="/{}">x</a>',
        '<!-- <a href="{}-comment"> -->',
        "<script>'<a href=\"{}-script\">'</script>",
        '<link href="{}-link"><a data-href="{{}}">',
    ]
    labels = [
        "2",
        " 3 ",
        "<b>4</b>",
        "0",
        "99999999999999999999",
        "2 3",
        "٣",
        "suivant",
    ]
    links = "".join(
        choice(link_templates).format(choice(PAGE_PATHS))
        for _ in range(choice([0, 3, 8, 8]))
    )
    classes = ["ui-Pagination", "pagination", "PAGINATION"]
    pagination = "".join(
        f"<li class='{choice(classes)}'>{choice(labels)}</li>" for _ in range(2)
    )
    return {
        "page_id": page_id,
        "crawl_id": rng.randrange(8),
        "search_query": choice(["data", None]),
        "page_no": choice([0, 1, 1, 1, 2, 3, 4, 11]),
        "url": choice(
            ["https://board.example/fr/jobs?page=1"] * 5
            + ["https://board.example?x=/y", "relative"]
        ),
        "fetched_at": _random_timestamp(rng),
        "html": choice(
            [
                None,
                "",
                *[f"<html><body><div>{links}</div><ol>{pagination}</ol></body></html>"]
                * 8,
            ]
        ),
    }


def _random_posting_page(rng: Random, page_id: int) -> dict:
    choice = rng.choice
    fields = {
        ("job-company-name", "company-name", "Entreprise"): [
            "Acme &amp; Fils",
            "<span>Ac</span><b>me</b><br>SAS",
            "&nbsp;",
        ],
        ("job-location", "location", "Lieu"): [
            "Lyon",
            "69 - Aix en Provence",
            "CDI",
            "Pa",
            "Le Mans, Paris",
            "Évry",
        ],
        ("job-contract-type", "contract-type", "Type de contrat"): [
            "Intérim",
            "Prise de poste : mai",
            "Permanent",
            "autre",
        ],
        ("job-category", "category", "Secteur"): [
            "Santé",
            "<div class=icon></div> Conseil <!-- x -->",
            "",
        ],
        ("job-experience", "experience", "Expérience"): ["&gt; 10", "< 1 an", "4 ans"],
        ("job-salary", "salary", "Salaire"): [
            "45K €",
            "à voir",
            "30 k - 40 K",
            "38.5 K",
            "2 500 € brut / mois",
            "1",
        ],
        ("job-publication-date", "publication-date", "Date"): [
            "Il y a 3 jours",
            "il y a un mois",
            "hier",
            "il y a 0 an",
        ],
    }
    field_templates = [
        '<div data-testid="{0}">{3}</div>',
        "<DIV class='row\t{1}'>{3}</DIV>",
        '<div class="{1}-x">{3}</div>',
        "<div><div>{2} :</div><p>-</p><div></div><div>{3}</div></div>",
        "<div><div><b>{2}</b></div><div>{3}</div></div>",
        "<p>{2} : {3}</p>",
        '<!-- <div class="{1}">{3}</div> -->',
        '<script>let a = "<div class={1}>{3}</div>";</script>',
        "",
    ]
    titles = ["Data_H F_A12_Lyon", "Paris", "TOURS", "12_34", "Chef_nimes"]
    titles += ["Alternance  Data", "_", "Dev\n<em>Ops</em>", ""]
    paragraph = f"<p>{'mot ' * choice([2, 12, 13, 50, 51])}</p>"
    description_classes = [
        "JobDescription",
        "job-description",
        "a job-sections",
        "x",
        "x",
    ]
    blocks = [
        f"<h1 {choice(['class=job-title', 'data-testid=job-title', 'id=x'])}>{choice(titles)}</h1>",
        *(
            choice(field_templates).format(*names, choice(values))
            for names, values in fields.items()
        ),
        choice(
            [
                "",
                "<time>x</time>",
                '<time datetime="">x</time>',
                '<time datetime="2025-01-01">x</time>',
            ]
        ),
        choice(
            ["", "<p>Localisation : près de Saint-Denis</p>", "<p>RÉMUNÉRATION 41k</p>"]
        ),
        f"<section><h2>Offres similaires</h2>{paragraph}</section>",
        f"<section><div class='{choice(description_classes)}'>{paragraph}</div></section>",
        choice(
            [
                "",
                "<div class=MarkdownText>un<div class=MarkdownText>deux "
                + "é" * 20
                + "</div></div>",
            ]
        ),
    ]
    rng.shuffle(blocks)
    head = "<!DOCTYPE html><html><head><title>Lieu : Nice</title><style>p > b {}</style></head>"
    return {
        "page_id": page_id,
        "crawl_id": rng.randrange(8),
        "url": "https://board.example"
        + choice(PAGE_PATHS[:-1] if page_id > 5 else PAGE_PATHS),
        "fetched_at": _random_timestamp(rng),
        "html": choice(
            [
                None,
                "",
                *[f"{head}<body><main>{''.join(blocks)}</main></body></html>"] * 12,
            ]
        ),
    }


def _random_jobs(rng: Random) -> list[dict]:
    return [
        {
            "id": 5 * i - 10,
            "title": rng.choice(TITLES) or "",
            "company": rng.choice(COMPANIES),
            "location": rng.choice(
                [*PLACES, *(f"Ville{letter}" for letter in "abcdefghijklmnop")]
            ),
            "contract_type": rng.choice(["CDI", "cdi", "", None, "c" * 51]),
            "description": rng.choice(DESCRIPTIONS),
            "url": rng.choice(URLS[:12] + URLS[-7:]),
            "source": rng.choice(["JOB_BOARD", "", None]),
            "scraped_at": rng.choice(
                [None, *(_random_timestamp(rng) for _ in range(5))]
            ),
            "created_at": rng.choice([None, at("2024-01-01T00:00:00")]),
        }
        for i in range(40)
    ]


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "sector": rng.choice(["data", "Data", "", None, f"own{request_id}"]),
        "keywords": rng.choice(KEYWORDS),
        "location": rng.choice(["LYON", "Paris", "b - c", " ", "", None, None]),
        "distance": rng.choice([None, 0, 5, 20]),
        **_random_coordinates(rng),
    }


def _random_check_run(rng: Random, run_id: int) -> dict:
    statuses = [
        "success",
        "success",
        "SUCCESS",
        "warning",
        "failed",
        "not_tested",
        None,
    ]
    choices = [None, *({"name": "n", "status": status} for status in statuses)]
    checks = [rng.choice(choices) for _ in range(run_id % 17)]
    return {
        "check_run_id": run_id,
        "checked_at": _random_timestamp(rng),
        "checks": None if run_id == 1 else checks,
    }
