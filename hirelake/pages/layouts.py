"""CSS and XPath selectors for the fields of a job posting page."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain


@dataclass(frozen=True)
class Layout:
    """Selectors for each field and for the description, in priority order."""

    fields: Mapping[str, Sequence[str]]
    description: Sequence[str]

    @property
    def selectors(self) -> list[str]:
        return list(chain(*self.fields.values(), self.description))

    def updated(self, overrides_json: str) -> "Layout":
        """Return a copy with selectors overridden by a JSON object like `{"title": ["h1.name", "//h1"]}`."""
        overrides = json.loads(overrides_json)
        for name, selectors in overrides.items():
            if not isinstance(selectors, list) or not selectors:
                raise ValueError(
                    f"The field {name!r} needs a list of at least one selector."
                )
        description = overrides.pop("description", self.description)
        return Layout({**self.fields, **overrides}, description)


# Job board selectors that identify a field explicitly by test id, class or label.
NAMED_LAYOUT = Layout(
    fields={
        "title": ("h1[data-testid='job-title']", "h1.job-title"),
        "company": ("div[data-testid='job-company-name']", "div.company-name"),
        "location": (
            "div[data-testid='job-location']",
            "div.location",
            "//div[contains(string-join(text()), 'Lieu')]/following-sibling::div",
        ),
        "contract_type": (
            "div[data-testid='job-contract-type']",
            "div.contract-type",
            "//div[contains(string-join(text()), 'Type de contrat')]/following-sibling::div",
        ),
        "category": (
            "//div[contains(string-join(text()), 'Secteur')]/following-sibling::div",
            "div[data-testid='job-category']",
            "div.category",
        ),
        "experience": (
            "//div[contains(string-join(text()), 'Expérience')]/following-sibling::div",
            "div[data-testid='job-experience']",
            "div.experience",
        ),
        "salary": (
            "div[data-testid='job-salary']",
            "div.salary",
            "//div[contains(string-join(text()), 'Salaire')]/following-sibling::div",
        ),
        "date_text": (
            "div[data-testid='job-publication-date']",
            "div.publication-date",
        ),
    },
    description=(
        "div[data-testid='job-description']",
        "div.job-description",
        "div[class*='Description']",
        "div[class*='MarkdownText']",
        "div[class*='job-sections']",
    ),
)

# All job board selectors, including generated class names and positional selectors for the header and info box.
FULL_LAYOUT = Layout(
    fields={
        "title": (
            "h1[data-testid='job-title']",
            "h1.job-title",
            "h1.sc-dmqHEX",
            "h1.wui-heading--lg",
            "//h1[contains(@class, 'JobViewTitle')]",
        ),
        "company": (
            "div[data-testid='job-company-name']",
            "a[data-testid='company-link']",
            "div.sc-beqWaB a",
            "div.company-name",
            "a[href*='/companies/']",
        ),
        "location": (
            "div[data-testid='job-location']",
            "div.location",
            "div[class*='Location']",
            ".sc-dmqHEX div:nth-child(1)",
            ".wui-text--subtitle:nth-child(1)",
            "//div[contains(text(), 'Lieu')]/following-sibling::div",
            "//p[contains(text(), 'Lieu')]/following-sibling::p",
            "//div[contains(@class, 'JobViewInfos')]/div[1]",
        ),
        "contract_type": (
            "div[data-testid='job-contract-type']",
            "div.contract-type",
            "div[class*='ContractType']",
            ".sc-dmqHEX div:nth-child(2)",
            ".wui-text--subtitle:nth-child(2)",
            "//div[contains(text(), 'Type de contrat')]/following-sibling::div",
            "//p[contains(text(), 'Type de contrat')]/following-sibling::p",
            "//div[contains(@class, 'JobViewInfos')]/div[2]",
        ),
        "category": (
            "//div[contains(text(), 'Secteur') or contains(text(), 'Catégorie')]/following-sibling::div",
            "div[data-testid='job-category']",
            "div.category",
        ),
        "experience": (
            "//div[contains(text(), 'Expérience')]/following-sibling::div",
            "div[data-testid='job-experience']",
            "div.experience",
            ".sc-dmqHEX div:nth-child(3)",
            ".wui-text--subtitle:nth-child(3)",
            "//div[contains(@class, 'JobViewInfos')]/div[3]",
        ),
        "salary": (
            "div[data-testid='job-salary']",
            "div.salary",
            "div[class*='Salary']",
            ".sc-dmqHEX div:last-child",
            ".wui-text--subtitle:last-child",
            "//div[contains(text(), 'Salaire')]/following-sibling::div",
            "//div[contains(text(), 'Rémunération')]/following-sibling::div",
            "//p[contains(text(), 'Salaire')]/following-sibling::p",
            "//div[contains(@class, 'JobViewInfos')]/div[4]",
            ".sc-dmqHEX div:nth-child(3)",
            ".wui-text--subtitle:nth-child(3)",
            "//div[contains(@class, 'JobViewInfos')]/div[3]",
        ),
        "date_text": (
            "div[data-testid='job-publication-date']",
            "div.publication-date",
            ".sc-dmqHEX time",
            ".wui-text--caption",
            "//div[contains(text(), 'Publiée')]",
            "//div[contains(text(), 'Postée')]",
            "//time",
        ),
    },
    description=(
        "div[data-testid='job-description']",
        "div.job-description",
        "div[class*='Description']",
        ".sc-dmqHEX div.MarkdownText",
        ".wui-text--body div.MarkdownText",
        "div[class*='MarkdownText']",
        "div[class*='job-sections']",
        "div.wui-rich-text",
    ),
)
