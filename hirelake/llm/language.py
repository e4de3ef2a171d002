"""Identify languages by Bayesian fusion of evidence from a document's text, markup, URL and host.

    P(language | document)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The last two factors are estimated by grouped aggregation of text-only predictions over the whole input,
so a tag that sites leave at its default carries little weight. Priors are smoothed hierarchically: host
towards domain, domain towards TLD, and TLD towards the whole corpus and the TLD's common languages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
    trim,
    when,
    zip_with,
)

from hirelake.functions.common import (
    ColumnOrName,
    regexp_extract_or_null,
    array_literal,
    empty_if_null,
    let,
)
from hirelake.llm.language_model import TextModel, language_code
from hirelake.operators.balance import salted_join
from hirelake.storage import pin

UNDETERMINED = "und"

# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 8.0

# Assumed accuracy of a declared language tag before observing the corpus.
DECLARED_LANGUAGE_TRUST = 0.9

# Country-code TLDs where each language is common, and the factor by which they boost its prior.
LANGUAGE_TLDS = {
    "de": ("de", "at", "ch", "li"),
    "en": ("uk", "us", "au", "nz", "ie", "ca"),
    "es": ("es", "mx", "ar", "cl", "pe", "uy", "ve"),
    "fr": ("fr", "be", "ch", "lu", "ca", "sn"),
    "it": ("it", "ch"),
    "ja": ("jp",),
    "nl": ("nl", "be"),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru", "by"),
    "zh": ("cn", "tw", "hk"),
}
TLD_PRIOR_FACTOR = 20.0

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:]*)"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)""",
)
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


def extract_page_evidence(html: ColumnOrName, url: ColumnOrName) -> list[Column]:
    """Extract the `text`, `declared` and `address` columns that `identify_languages` expects from a web page."""
    declared = coalesce(
        *(
            regexp_extract_or_null(html, pattern)
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )
    text = regexp_replace(html, _MARKUP_PATTERN, " ")
    return [
        text.alias("text"),
        declared.alias("declared"),
        empty_if_null(url).alias("address"),
    ]


def extract_text_evidence(text: ColumnOrName, source: ColumnOrName) -> list[Column]:
    """Like `extract_page_evidence`, but for plain text: `declared` is null and the source is used as the host."""
    declared = lit(None).cast("string")
    return [
        empty_if_null(text).alias("text"),
        declared.alias("declared"),
        empty_if_null(source).alias("address"),
    ]


def identify_languages(
    evidence_df: DataFrame, model: TextModel, min_confidence: float = 0.8
) -> DataFrame:
    """Predict a language for each row of `doc_id`, `text`, `declared` language tag and `address`.

    The output has `doc_id`, the most likely `language` with its posterior as `confidence`, the text-only
    prediction `text_language`, the `declared` code, and a `kept` flag for rows that meet `min_confidence`.

    Text that has no letters, or fits none of the model's languages better than random text, is
    `UNDETERMINED` with `kept` set to false. Missing or unknown tags are ignored. Rows without an address
    are grouped as one host. Ties are broken alphabetically by language code, and rows are not deduplicated.
    """
    languages = model.languages
    host = empty_if_null(regexp_extract_or_null(lower(trim("address")), _HOST_PATTERN))
    df = evidence_df.select(
        "doc_id",
        "text",
        language_code("declared").alias("declared"),
        host.alias("host"),
    )
    is_known = coalesce(array_max("log_ratios") > 0, lit(False))
    text_probs = when(is_known, _softmax("log_ratios")).otherwise(
        _double_array([0.0] * len(languages))
    )
    scored_df = pin(
        model.score(df).withColumns({"is_known": is_known, "belief": text_probs})
    )

    corpus_counts, tag_likelihoods = _compute_corpus_statistics(scored_df, languages)
    joined_df = salted_join(
        scored_df,
        _aggregate_probabilities_by_host(scored_df, len(languages)),
        ["host"],
        "doc_id",
    )
    prior = _elementwise_product(_host_prior(corpus_counts, languages), tag_likelihoods)
    posterior_df = joined_df.withColumn(
        "posterior",
        _softmax(
            zip_with("log_ratios", prior, lambda log_ratio, p: log_ratio + log(p))
        ),
    )

    def predict_language(probs_col: str) -> Column:
        code = get(
            array_literal(languages),
            (array_position(probs_col, array_max(probs_col)) - 1).cast("int"),
        )
        return when(col("is_known"), code).otherwise(UNDETERMINED)

    confidence = when(col("is_known"), F.round(array_max("posterior"), 6)).otherwise(
        0.0
    )
    return posterior_df.select(
        "doc_id",
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        predict_language("belief").alias("text_language"),
        "declared",
        (col("is_known") & (confidence >= min_confidence)).alias("kept"),
    )


def _compute_corpus_statistics(
    scored_df: DataFrame, languages: tuple[str, ...]
) -> tuple[list[float], Column]:
    """Return the expected document count per language, and the per-language likelihoods of a row's declared tag."""
    n_langs = len(languages)
    # Index 0 represents a missing or unknown tag, so at most n_langs + 1 rows are collected.
    tag_index = coalesce(
        array_position(array_literal(languages), col("declared")), lit(0)
    ).cast("int")
    counts_by_tag = dict(
        scored_df.groupBy(tag_index).agg(_elementwise_sum("belief", n_langs)).collect()
    )
    untagged, *tagged = (
        counts_by_tag.get(i, [0.0] * n_langs) for i in range(n_langs + 1)
    )
    tagged_totals = [sum(counts) for counts in zip(*tagged, strict=True)]

    def estimate_likelihood(declared: int, actual: int) -> float:
        expected = (
            DECLARED_LANGUAGE_TRUST * (declared == actual)
            + (1 - DECLARED_LANGUAGE_TRUST) / n_langs
        )
        return (tagged[declared][actual] + PRIOR_DOCUMENTS * expected) / (
            tagged_totals[actual] + PRIOR_DOCUMENTS
        )

    likelihoods = [
        [1.0] * n_langs,
        *(
            [estimate_likelihood(declared, actual) for actual in range(n_langs)]
            for declared in range(n_langs)
        ),
    ]
    corpus_counts = [
        sum(counts) for counts in zip(untagged, tagged_totals, strict=True)
    ]
    return corpus_counts, array_literal(likelihoods, "array<double>")[tag_index]


def _aggregate_probabilities_by_host(scored_df: DataFrame, n_langs: int) -> DataFrame:
    """Return each `host` with its TLD (`suffix`) and summed probabilities `in_host`, `in_domain` and `in_suffix`."""
    hosts_df = scored_df.groupBy("host").agg(
        _elementwise_sum("belief", n_langs).alias("in_host")
    )
    # Domains under a public suffix such as co.uk have three labels.
    label_offset = when(
        col("host").rlike(r"\.(?:ac|co|com|edu|gouv|gov|net|org)\.[a-z]{2}$"), -3
    ).otherwise(-2)
    domain = call_function("substring_index", col("host"), lit("."), label_offset)
    hosts_df = enriched_df = pin(
        hosts_df.withColumns(
            {"domain": domain, "suffix": regexp_extract("host", r"\.([^.]++)$", 1)}
        )
    )
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            _elementwise_sum("in_host", n_langs).alias(f"in_{level}")
        )
        enriched_df = salted_join(enriched_df, totals_df, [level], "host")
    return enriched_df.drop("domain")


def _host_prior(corpus_counts: list[float], languages: tuple[str, ...]) -> Column:
    """Compute a row's leave-one-out prior from its TLD, domain and host, so its own text is not counted twice."""
    tld_matches = [
        col("suffix").isin(*LANGUAGE_TLDS.get(code, ())) for code in languages
    ]
    factors = array(
        *(when(match, TLD_PRIOR_FACTOR).otherwise(1.0) for match in tld_matches)
    ).cast("array<double>")
    prior = _normalise(
        _elementwise_product(
            _double_array([count + 1 for count in corpus_counts]), factors
        )
    )
    for level in ("in_suffix", "in_domain", "in_host"):
        other_counts = zip_with(
            level,
            "belief",
            lambda total, row_prob: greatest(total - row_prob, lit(0.0)),
        )
        prior = _normalise(
            zip_with(other_counts, prior, lambda count, p: count + PRIOR_DOCUMENTS * p)
        )
    return prior


def _double_array(values: list[float]) -> Column:
    return array_literal(values, "double")


def _elementwise_sum(array_col: str, size: int) -> Column:
    return array(*(F.sum(col(array_col)[i]) for i in range(size))).cast("array<double>")


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: ColumnOrName) -> Column:
    def shift_and_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalise(let(logits, shift_and_exp))
