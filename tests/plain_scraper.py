"""Reference scraper that parses one page at a time with the standard library. Slow, but easy to verify."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import urlsplit

from hirelake.functions.labels import CONTRACT_LABELS, EXPERIENCE_BANDS
from hirelake.pages.recovery import CITIES, CONTRACT_HINTS, TITLE_CITIES
from hirelake.schemas import PLACEHOLDERS


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    def descendants(self, tag=None):
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag):
                    yield child
                yield from child.descendants(tag)

    def attribute(self, name):
        return self.attributes.get(name) or ""

    def raw(self):
        if self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            child.raw() if isinstance(child, Node) else child.replace("\n", " ")
            for child in self.children
        )
        return (
            inner_text
            if self.tag in ("a", "b", "em", "i", "span", "strong", "time")
            else f"\n{inner_text}\n"
        )

    def text(self):
        return "\n".join(
            " ".join(line.split()) for line in self.raw().split("\n") if line.split()
        )

    def follows_label(self, label):
        preceding_siblings = self.parent.children[: self.parent.children.index(self)]
        divs = [
            node
            for node in preceding_siblings
            if isinstance(node, Node) and node.tag == "div"
        ]
        return any(
            label in "".join(text for text in div.children if isinstance(text, str))
            for div in divs
        )


class HTMLTreeBuilder(HTMLParser):
    def __init__(self, source):
        super().__init__()
        self.root = self.current = Node("", {})
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(
            Node(tag, {}, self.current) if tag == "template" else node
        )
        if tag not in ("br", "meta", "link"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node.parent and node.tag != tag:
            node = node.parent
        self.current = node.parent or self.current

    def handle_data(self, data):
        self.current.children.append(data)


def first(values):
    return next((value for value in values if value), None)


def get_first_successful_attempt(**attempts):
    return next(
        ((value, name) for name, value in attempts.items() if value), (None, None)
    )


def match_label(text, keywords_by_label):
    return first(
        label
        for label, keywords in keywords_by_label.items()
        if any(keyword in (text or "").lower() for keyword in keywords)
    )


def slug_to_title(slug):
    return (
        " ".join(word.capitalize() for word in slug.replace("-", " ").split(" "))
        or None
    )


def extract_raw_fields(root):
    def extract_field(test_id, css_class, label=None, tag="div", label_first=False):
        nodes = list(root.descendants(tag))
        selector_matches = [
            node for node in nodes if node.attribute("data-testid") == test_id
        ]
        selector_matches += [
            node for node in nodes if css_class in node.attribute("class").split()
        ]
        label_matches = [node for node in nodes if label and node.follows_label(label)]
        return first(
            node.text()
            for node in (
                label_matches + selector_matches
                if label_first
                else selector_matches + label_matches
            )
        )

    return {
        "title": extract_field("job-title", "job-title", tag="h1"),
        "company": extract_field("job-company-name", "company-name"),
        "location": extract_field("job-location", "location", "Lieu"),
        "contract_type": extract_field(
            "job-contract-type", "contract-type", "Type de contrat"
        ),
        "category": extract_field(
            "job-category", "category", "Secteur", label_first=True
        ),
        "experience": extract_field(
            "job-experience", "experience", "Expérience", label_first=True
        ),
        "salary": extract_field("job-salary", "salary", "Salaire"),
        "date_text": extract_field("job-publication-date", "publication-date"),
    }


def description(root):
    divs = list(root.descendants("div"))
    class_substrings = "Description", "MarkdownText", "job-sections"
    groups = [
        [div for div in divs if div.attribute("data-testid") == "job-description"],
        [div for div in divs if "job-description" in div.attribute("class").split()],
        *(
            [div for div in divs if substring in div.attribute("class")]
            for substring in class_substrings
        ),
    ]
    group_texts = [
        "\n".join(div.text() for div in group if div.text()) for group in groups
    ]
    sections = [
        section.text()
        for main in root.descendants("main")
        for section in main.descendants("section")
    ]
    return get_first_successful_attempt(
        selector=first(text for text in group_texts if len(text) > 50),
        section=first(
            text
            for text in sections
            if len(text) > 200 and not text.startswith("Offres similaires")
        ),
    )


def location(fields, body, url):
    raw_location, url, title_parts = (
        fields["location"] or "",
        url.lower(),
        (fields["title"] or "").lower().split("_"),
    )
    labels = "lieu", "localisation"
    snippets = [
        first(re.findall(rf"{label}\s*:?\s*([^\n,]+)", body.lower())) or ""
        for label in labels
    ]
    is_valid = len(raw_location) > 2 and not re.search(
        r"\d|cdi|cdd|stage|alternance|type de contrat", raw_location.lower()
    )
    return get_first_successful_attempt(
        field=raw_location if is_valid else None,
        url=first(
            slug_to_title(city)
            for city in CITIES
            if f"_{city}" in url or f"/{city}" in url
        ),
        slug=first(
            slug_to_title(city)
            for city in CITIES
            if city in url.split("/")[-1].split("_")[0]
        ),
        text=first(
            slug_to_title(city)
            for text in snippets
            for city in CITIES
            if city in text or city.replace("-", " ") in text
        ),
        title=first(
            slug_to_title(city)
            for city in CITIES
            if len(title_parts) > 1 and city in title_parts
        ),
    )


def contract_type(fields, body, url):
    def normalize_contract(text):
        if text == PLACEHOLDERS["contract_type"]:
            return "Type de contrat non spécifié"
        return match_label(text, CONTRACT_LABELS) or text.capitalize()

    raw_contract = fields["contract_type"] or ""
    snippet = first(re.findall(r"type de contrat\s*:?\s*([^\n]+)", body.lower())) or ""
    return get_first_successful_attempt(
        field=(
            None
            if re.search("prise de poste|lieu|salaire|expérience", raw_contract.lower())
            else normalize_contract(raw_contract)
        ),
        text=re.search(
            "cdi|cdd|stage|alternance|freelance|intérim|apprentissage", snippet
        )
        and normalize_contract(snippet),
        title=match_label(fields["title"], CONTRACT_HINTS),
        url=match_label(url, CONTRACT_HINTS),
    )


def salary_wording(text):
    patterns = [
        r"salaire\s*:\s*(\d[\d\s.,]*(?:[àa]\s*\d[\d\s.,]*)?(?:k\s*€|€|euros)"
        r"(?:\s*(?:brut|net|par mois|par an|annuel|mensuel))?)",
        r"[\d\s,.]+[àa-][\d\s,.]+(?:k\s*€|€|euros|k)",
        r"[\d\s,.]+(?:k\s*€|€|euros|k)",
    ]
    amount = first(
        match.strip()
        for pattern in patterns
        for match in re.findall(pattern, text.lower())
    )
    thousands = first(re.findall(r"(\d+[\s.,]?\d*)\s*k", amount or "")) or ""
    if (
        re.fullmatch(r"\d+[.,]?\d*", thousands.strip())
        and " à " not in amount
        and "-" not in amount
    ):
        return f"{int(Decimal(thousands.replace(',', '.')) * 1000)} €"
    return amount or text.strip()


def salary(fields, body):
    patterns = [
        r"salaire\s*:?\s*([^\n,.]+(?:\.\d+)?[€k\s]*)",
        r"r[ée]mun[ée]ration\s*:?\s*([^\n,.]+(?:\.\d+)?[€k\s]*)",
        r"(\d+[\s,.]*\d*\s*[€k]\s*(?:brut|net)?)\s*(?:par|/|\\)\s*(?:mois|an)",
        r"\d+[\s,.]*\d*\s*[€k]\s*[à-]\s*\d+[\s,.]*\d*\s*[€k]",
    ]
    snippets = [
        match
        for pattern in patterns
        for match in re.findall(pattern, body, re.IGNORECASE)
    ]
    salary_snippet = first(
        text for text in snippets if len(text) > 3 and re.search(r"\d", text)
    )
    text, found_by = get_first_successful_attempt(
        field=fields["salary"], text=(salary_snippet or "").strip()
    )
    return (
        None if text in (None, "Salaire non disponible") else salary_wording(text)
    ), found_by


def publication_date(root, fields, fetched_at):
    text = fields["date_text"] or ""
    time_node = first(root.descendants("time"))
    relative_match = re.search(r"il y a (\d{1,3}) (jour|semaine|mois|an)", text.lower())
    days = (
        relative_match
        and int(relative_match[1])
        * {"jour": 1, "semaine": 7, "mois": 30, "an": 365}[relative_match[2]]
    )
    return get_first_successful_attempt(
        attribute=time_node and time_node.attribute("datetime"),
        relative=relative_match
        and f"{fetched_at - timedelta(days=days):%Y-%m-%dT%H:%M:%SZ}",
        text="il y a" not in text.lower() and text,
    )


def names(fields, job_location, url):
    slug_title = slug_to_title(url.split("/")[-1].split("_")[0])
    title = fields["title"] or slug_title
    if title and "_" in title:
        title_parts = [
            part
            for part in title.split("_")
            if not re.search("f h|h f|m f|f m", part.lower())
            and not (len(part) < 10 and re.search(r"\d", part))
            and not (job_location and part.lower() == job_location.lower())
        ]
        title = " ".join(title_parts) if title_parts else title.split("_")[0]
    if title and title.lower() in TITLE_CITIES:
        job_location = job_location or title
        title = (
            slug_title if slug_title and slug_title.lower() != title.lower() else title
        )
    company = fields["company"] or slug_to_title(
        url.partition("/companies/")[2].split("/")[0]
    )
    return {"title": title, "company": company, "location": job_location}


def parse_posting(page):
    """Return the output of each parsing step for a page. Recovered fields are (value, found_by) tuples."""
    root = HTMLTreeBuilder(page["html"]).root
    fields = extract_raw_fields(root)
    body = (first(root.descendants("body")) or root).text()
    url = page["url"]
    recovered = {
        "description": description(root),
        "location": location(fields, body, url),
        "contract_type": contract_type(fields, body, url),
        "salary": salary(fields, body),
        "publication_date": publication_date(root, fields, page["fetched_at"]),
    }
    return {
        "fields": fields,
        "found": recovered,
        "names": names(fields, recovered["location"][0], url),
    }


def links(page):
    parsed_url = urlsplit(page["url"])
    origin = f"{parsed_url.scheme}://{parsed_url.netloc}" if parsed_url.netloc else ""
    hrefs = [
        node.attribute("href")
        for node in HTMLTreeBuilder(page["html"]).root.descendants("a")
    ]
    posting_hrefs = [
        href for href in hrefs if "/companies/" in href and "/jobs/" in href
    ]
    return {
        (origin + href if re.match("/(?!/)", href) else href).split("?")[0]
        for href in posting_hrefs
    }


def get_latest_fetch(pages):
    successful_fetches = [page for page in pages if page["html"] is not None]
    return max(
        successful_fetches,
        key=lambda page: (page["fetched_at"], page["page_id"]),
        default=None,
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def build_crawl_log(search_pages, limit):
    attempts = group_rows(search_pages, "crawl_id", "page_no")
    for (crawl_id, page_no), page_attempts in attempts.items():
        page = get_latest_fetch(page_attempts)
        first_page = get_latest_fetch(attempts.get((crawl_id, 1), []))
        planned_pages = 0
        if first_page:
            nodes = HTMLTreeBuilder(first_page["html"]).root.descendants()
            page_labels = [
                node.text()
                for node in nodes
                if re.search("[Pp]agination", node.attribute("class"))
            ]
            planned_pages = min(
                limit,
                max(
                    (int(text) for text in page_labels if re.fullmatch("[0-9]+", text)),
                    default=limit,
                ),
            )
        posting_urls = links(page) if page else set()
        conditions = {
            "failed": not page,
            "unplanned": not 1 <= page_no <= planned_pages,
            "empty": not posting_urls,
            "found": True,
        }
        outcome = {
            "links": posting_urls,
            "planned_pages": planned_pages,
            "outcome": get_first_successful_attempt(**conditions)[1],
        }
        yield {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "attempts": len(page_attempts),
            **outcome,
        }


def scrape(search_pages, job_pages, limit):
    attempts = group_rows(job_pages, "crawl_id", "url")
    for entry in build_crawl_log(search_pages, limit):
        for url in entry["links"] if entry["outcome"] == "found" else ():
            if page := get_latest_fetch(attempts[entry["crawl_id"], url]):
                parsed = parse_posting(page)
                experience = parsed["fields"]["experience"]
                values = (
                    parsed["fields"]
                    | {name: value for name, (value, _) in parsed["found"].items()}
                    | parsed["names"]
                )
                values["experience"] = (
                    match_label(experience, EXPERIENCE_BANDS) or experience
                )
                record = {
                    name: placeholder if values[name] is None else values[name]
                    for name, placeholder in PLACEHOLDERS.items()
                }
                crawl_metadata = {
                    "crawl_id": entry["crawl_id"],
                    "page_no": entry["page_no"],
                    "url": url,
                }
                yield {**crawl_metadata, "fetched_at": page["fetched_at"], **record}
