"""Column functions for parsing salaries from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    get,
    isnotnull,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    when,
)

from hirelake.functions.common import (
    ColumnOrName,
    regexp_extract_or_null,
    contains_any,
    first_matching_label,
    is_non_empty,
    let,
    map_lookup,
    default_if_empty,
)
from hirelake.functions.text import trim_whitespace
from hirelake.schemas import PLACEHOLDERS

# Captures a number followed by a currency. The second alternative consumes digits that cannot start such a
# number, without capturing them, to keep matching linear in the input length.
AMOUNT_PATTERN = (
    r"(?U)([0-9][\s0-9]*+[0-9,.]*+)\s*+(?:[€$£]|euro)|[0-9][\s0-9]*+(?:[0-9,.]*[,.])?"
)

# Keywords for each pay period and symbols for each foreign currency, in order of precedence.
PERIODICITIES = {
    "yearly": ("annuel", "par an"),
    "monthly": ("mensuel", "par mois"),
    "hourly": ("horaire", "de l'heure"),
}
CURRENCIES = {"GBP": ("£",), "USD": ("$",)}

# A working year has 52 weeks of 35 hours.
PERIODS_PER_YEAR = {"yearly": 1, "monthly": 12, "hourly": 1820}

# Match the amount in a salary field: after a label, as a range, or as a single value.
FIELD_PATTERNS = (
    r"(?U)salaire\s*:\s*([0-9][0-9\s.,]*(?:[àa]\s*[0-9][0-9\s.,]*)?(?:k\s*€|€|euros)"
    r"(?:\s*(?:brut|net|par mois|par an|annuel|mensuel))?)",
    r"(?U)(?<![0-9\s,.])([0-9\s,.]++[àa-][0-9\s,.]++(?:k\s*€|€|euros|k))",
    r"(?U)(?<![0-9\s,.])([0-9\s,.]++(?:k\s*€|€|euros|k))",
)

# Match a salary in free text: after one of two labels, per period, or as a range. The lookbehind prevents
# retrying a failed match from later digits of the same number.
PROSE_PATTERNS = (
    r"(?iU)salaire(?:\s*+:)?\s*([^\n,.]+(?:\.[0-9]+)?[€k\s]*)",
    r"(?iU)r[ée]mun[ée]ration(?:\s*+:)?\s*([^\n,.]+(?:\.[0-9]+)?[€k\s]*)",
    r"(?iU)(?<![0-9])([0-9]++[\s,.]*+[0-9]*+\s*+[€k]\s*+(?:brut|net)?)\s*+(?:par|/|\\)\s*+(?:mois|an)",
    r"(?iU)(?<![0-9])([0-9]++[\s,.]*+[0-9]*+\s*+[€k]\s*+[à-]\s*+[0-9]++[\s,.]*+[0-9]*+\s*+[€k])",
)


def salary_columns(text: ColumnOrName) -> dict[str, Column]:
    """Parse salary text into `min_salary`, `max_salary`, `salary_periodicity` and `currency`.

    The first two amounts are the minimum and the maximum. Commas are treated as decimal points, so an
    amount with multiple separators parses to null. If the minimum is null, so is the maximum.
    """
    lower_text = lower(text)
    amounts = array_remove(regexp_extract_all(lower_text, lit(AMOUNT_PATTERN), 1), "")
    min_salary = _parse_amount(get(amounts, 0))
    return {
        "min_salary": min_salary,
        "max_salary": when(isnotnull(min_salary), _parse_amount(get(amounts, 1))),
        "salary_periodicity": first_matching_label(lower_text, PERIODICITIES).when(
            is_non_empty(text), "monthly"
        ),
        "currency": first_matching_label(text, CURRENCIES).otherwise("EUR"),
    }


def yearly_pay(
    min_salary: Column, max_salary: Column, salary_periodicity: Column, currency: Column
) -> Column:
    """Annualise the midpoint of a `salary_columns` range. Return null unless the minimum is a positive EUR amount."""
    midpoint = coalesce((min_salary + max_salary) / 2, min_salary)
    return when(
        (currency == "EUR") & (min_salary > 0),
        midpoint * map_lookup(salary_periodicity, PERIODS_PER_YEAR),
    )


def salary_wording(text: ColumnOrName) -> Column:
    """Extract the amount text from a salary field, expanding the `k` suffix for single amounts.

    `1,5K par mois` becomes `1500 €` and `Fixe 40-45K€` becomes `40-45k€`. A field without an amount
    is only trimmed.
    """
    amount = coalesce(
        *(regexp_extract_or_null(lower(text), pattern) for pattern in FIELD_PATTERNS)
    )
    salary_text = coalesce(
        let(trim_whitespace(amount), _expand_thousands), trim_whitespace(text)
    )
    return when(is_non_empty(nullif(text, lit(PLACEHOLDERS["salary"]))), salary_text)


def extract_salary_mention(text: ColumnOrName) -> Column:
    """Extract the first salary mention from free text, or return null if there is none."""

    def extract_first_valid_match(pattern: str) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 1)
        return get(
            F.filter(matches, lambda match: (length(match) > 3) & match.rlike("[0-9]")),
            0,
        )

    return trim_whitespace(coalesce(*map(extract_first_valid_match, PROSE_PATTERNS)))


def _parse_amount(amount: Column) -> Column:
    return regexp_replace(replace(amount, lit(","), lit(".")), "[^0-9.]", "").try_cast(
        "double"
    )


def _expand_thousands(amount: Column) -> Column:
    # Shift the decimal point with string operations to stay exact for numbers of any length.
    thousands = regexp_extract(amount, r"(?U)(?<![0-9])([0-9]++[\s.,]?[0-9]*+)\s*+k", 1)
    pattern = r"(?U)\A([0-9]++)[.,]?([0-9]*+)\s*\z"
    integer_part = regexp_extract(thousands, pattern, 1)
    fractional_part = regexp_extract(thousands, pattern, 2)
    digits = default_if_empty(
        ltrim(concat(integer_part, rpad(fractional_part, 3, "0")), lit("0")), "0"
    )
    is_single_amount = is_non_empty(integer_part) & ~contains_any(amount, (" à ", "-"))
    return when(is_single_amount, concat(digits, lit(" €"))).otherwise(amount)
