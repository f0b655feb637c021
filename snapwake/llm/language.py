"""Language identification by Bayesian fusion of text, markup, top-level domain (TLD) and host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically. The host prior is the mean likelihood of the host's other
documents, shrunk towards the domain prior, which is in turn shrunk towards the TLD prior. The TLD
prior starts from the corpus prior, boosted for the country's language if it is a country code.
Long texts are therefore classified mostly by content, while short ones rely more on the prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    rtrim,
    struct,
    transform,
    when,
    zip_with,
)

from snapwake.functions.columns import evaluate_once
from snapwake.llm.frames import (
    join_lookup,
    let,
    make_unique_column_name,
    stored,
    with_struct_fields,
)
from snapwake.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    primary_language,
)

# Country-code TLDs with a single dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior odds multiplier for a language under one of its own country-code TLDs.
_SUFFIX_MATCH_ODDS = 20.0

# Floor on the prior, so that even a single-language host cannot override clear text evidence.
_MIN_PRIOR = 1e-3

_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([\w-]+)""",
)


@dataclass(frozen=True)
class LanguageSettings:
    """Evidence weights and filter thresholds for language identification.

    `declared_accuracy` is the probability that a declared language is correct. `smoothing` is the
    number of documents a host, domain or TLD needs to carry as much weight as its parent prior. A
    document is kept if it meets `min_letters` and `min_confidence` and its language is in
    `accepted` (None accepts everything except `und`).
    """

    declared_accuracy: float = 0.9
    smoothing: float = 10.0
    accepted: tuple[str, ...] | None = None
    min_confidence: float = 0.65
    min_letters: int = 20

    def __post_init__(self):
        if not 0 < self.declared_accuracy < 1 or self.smoothing <= 0:
            raise ValueError(
                "declared_accuracy must be between 0 and 1, and smoothing positive"
            )


def extract_declared_language(html: Column | str) -> Column:
    """Return the language declared in a page's `html` or `meta` tag, or null if there is none."""
    return coalesce(
        *(primary_language(regexp_extract(html, p, 1)) for p in _DECLARATION_PATTERNS)
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL or bare hostname, or null if there is none."""
    host = regexp_extract(
        lower(url), r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return nullif(rtrim(host, lit(".")), lit(""))


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    declared_lang: Column | str = "lang",
    url: Column | str = "source",
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Add the predicted `language`, its `confidence` and a `kept` flag to every row of `docs`.

    `url` is a URL or a source name; null falls back to the corpus prior. A null or unparseable
    declared language is ignored. A declared language without a profile becomes an extra candidate
    and uses the host's prior for `und`. Any other text that matches no profile is labelled `und`.
    Text without letters, including null or empty text, is `und` with confidence 0. Ties resolve to
    the earlier language code. Duplicate rows each contribute to their host's prior.
    """
    languages = profiles.languages
    host = extract_host(url)
    evidence = profiles.evidence("text")
    evidence_df = docs.select(
        host.alias("host"), evaluate_once(evidence).alias("evidence")
    )
    host_priors_df, corpus_prior = _compute_host_priors(
        evidence_df, languages, settings.smoothing
    )

    host_col = make_unique_column_name(docs, "_host")
    evidence_col = make_unique_column_name(docs, "_evidence")
    joined_df = join_lookup(docs, host, host_priors_df, host_col).withColumn(
        evidence_col, evidence
    )
    likelihoods = col(evidence_col)["likelihoods"]
    n_letters = col(evidence_col)["n_letters"]
    host_prior = _smooth_toward_parent(
        col(host_col)["sums"], likelihoods, col(host_col)["prior"], settings.smoothing
    )
    prior = transform(coalesce(host_prior, lit(corpus_prior)), lambda p: p + _MIN_PRIOR)
    declared_code = primary_language(declared_lang)
    declared_likelihoods = _declaration_likelihoods(declared_code, languages, settings)
    has_no_profile = ~array_contains(lit(list(languages)), declared_code)
    unprofiled_weight = when(
        has_no_profile, col(evidence_col)["unprofiled"] * settings.declared_accuracy
    )
    weights = array_append(
        _elementwise_product(likelihoods, declared_likelihoods),
        unprofiled_weight.otherwise(0.0),
    )
    priors = let(prior, lambda probs: array_append(probs, probs[0]))
    posterior = _normalize(_elementwise_product(weights, priors))
    candidates = array(*map(lit, languages), declared_code)

    def classify(probs: Column) -> Column:
        best_position = array_position(probs, array_max(probs)).cast("int")
        language = when(n_letters > 0, element_at(candidates, best_position))
        confidence = when(n_letters > 0, F.round(array_max(probs), 6)).otherwise(0.0)
        language = coalesce(language, lit(UNDETERMINED))
        meets_thresholds = (confidence >= settings.min_confidence) & (
            n_letters >= settings.min_letters
        )
        if settings.accepted is None:
            is_kept = meets_thresholds & (language != UNDETERMINED)
        else:
            is_kept = meets_thresholds & language.isin(list(settings.accepted))
        return struct(
            language.alias("language"),
            confidence.alias("confidence"),
            is_kept.alias("kept"),
        )

    return with_struct_fields(joined_df, let(posterior, classify)).drop(
        host_col, evidence_col
    )


def _compute_host_priors(
    evidence_df: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[DataFrame, list[float]]:
    """Return a per-host lookup table and the corpus prior.

    The table's `key` is the host, and its `value` holds the host's likelihood `sums` and its
    domain's `prior`. Each level excludes its child's contribution to avoid double counting.
    """

    def sum_arrays(
        df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        sums = (F.sum(col(input_col)[i]) for i in range(len(languages)))
        return df.groupBy(*keys).agg(array(*sums).alias(output_col))

    informative_df = evidence_df.filter(col("evidence.n_letters") > 0)
    hosts_df = sum_arrays(
        informative_df, ["host"], "evidence.likelihoods", "sums"
    ).withColumns(
        {
            "domain": coalesce(regexp_substr("host", lit(_DOMAIN_PATTERN)), "host"),
            "suffix": regexp_extract("host", r"\.([a-z][\w-]*)$", 1),
        }
    )
    hosts_df = stored(hosts_df, "hosts")
    domains_df = stored(
        sum_arrays(hosts_df, ["domain"], "sums", "domain_sums"), "domains"
    )
    suffixes_df = stored(
        sum_arrays(hosts_df, ["suffix"], "sums", "suffix_sums"), "suffixes"
    )
    totals = [
        1 + (total or 0)
        for total in sum_arrays(suffixes_df, [], "suffix_sums", "all").first()[0]
    ]
    corpus_prior = [total / sum(totals) for total in totals]

    odds = [
        when(
            col("suffix").isin(*SUFFIXES_BY_LANGUAGE.get(code, ())),
            _SUFFIX_MATCH_ODDS * prob,
        ).otherwise(prob)
        for code, prob in zip(languages, corpus_prior)
    ]
    prior = _normalize(array(*odds))
    for sums_col, child_sums_col in (
        ("suffix_sums", "domain_sums"),
        ("domain_sums", "sums"),
    ):
        prior = _smooth_toward_parent(
            col(sums_col), col(child_sums_col), prior, smoothing
        )
    joined_df = hosts_df.join(domains_df, "domain").join(suffixes_df, "suffix")
    value = struct("sums", prior.alias("prior"))
    return (
        joined_df.select(col("host").alias("key"), value.alias("value")),
        corpus_prior,
    )


def _smooth_toward_parent(
    sums: Column, excluded: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Normalize `sums - excluded` after adding `smoothing` pseudo-counts from `parent_prior`."""
    counts = zip_with(sums, excluded, lambda total, x: greatest(total - x, lit(0.0)))
    return _normalize(
        zip_with(counts, parent_prior, lambda count, prob: count + smoothing * prob)
    )


def _declaration_likelihoods(
    declared_code: Column, languages: Sequence[str], settings: LanguageSettings
) -> Column:
    match_prob = settings.declared_accuracy
    mismatch_prob = (1 - match_prob) / max(1, len(languages) - 1)

    def build_likelihoods(code: Column) -> Column:
        return array(
            *(
                when(code == lang, match_prob).otherwise(mismatch_prob)
                for lang in languages
            )
        )

    return let(declared_code, build_likelihoods)


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)
