"""Detect and redact personal data (PII) using weak supervision, without labelled examples.

Regex patterns generate candidate spans. Six labeling functions (labelers) vote positive, vote
negative or abstain on each: three regex checks, a gazetteer and two context checks. From their
agreement, expectation-maximisation (EM) estimates each labeler's reliability and each candidate's
probability of being PII (Ratner et al., 2016). A logistic regression trained on these soft labels
makes the final prediction.

Well-formed emails, IP addresses, card numbers and phone numbers are base spans: they are always
reported and serve as known positives in training. All logic uses column expressions, and no text is
shuffled: fitting is one pass that counts candidate feature combinations, and inference is another.
"""

import math
import operator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from aislerank.llm.arrays import bind_once, prefix_scan

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "ssn", "secret", "name"]
LABELERS = ["format", "checksum", "decoy", "gazetteer", "cue", "counter_cue"]
CONTEXT_CHARS = 32

# Pseudo-counts for the prior on labeler reliability: 8 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
MAX_EM_ROUNDS, EM_TOLERANCE = 25, 2e-3
# Prior variance of the classifier weights, which sets the L2 regularisation strength.
WEIGHT_VARIANCE = 25.0


@dataclass(frozen=True)
class SpanPattern:
    """A regex for candidate spans of one kind, run only on texts matching the cheaper `hint`.

    Quantifiers are possessive and anchored at the start of a run. This does not change the matches,
    but it keeps Java's regex engine linear and avoids stack overflows on very long runs.
    """

    kind: str
    hint: str
    pattern: str
    is_base: bool = False


LOCAL_PART = r"[A-Za-z0-9._%+-]"
LABEL = r"[A-Za-z0-9-]"
SPELLED_AT = r" ?[\[(](?i:at)[\])] ?"
SPELLED_DOT = r" ?[\[(](?i:dot)[\])] ?"
SPAN_PATTERNS = [
    SpanPattern(
        "email",
        "@",
        rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@{LABEL}++(?:\.{LABEL}++)++",
        True,
    ),
    SpanPattern(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True
    ),
    SpanPattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", True),
    SpanPattern("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", True),
    SpanPattern(
        "email",
        r"[\[(](?i:at)",
        rf"(?<!{LOCAL_PART}){LOCAL_PART}++{SPELLED_AT}{LABEL}++(?:(?:\.|{SPELLED_DOT}){LABEL}++)++",
    ),
    SpanPattern(
        "phone",
        "[0-9]{4}",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|(?<![0-9] )(?![0-9 ]{17})[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
    ),
    SpanPattern("ssn", "-[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    SpanPattern("secret", "[=:]", r"""(?<=[=:] ?["']?)(?!//)[\w+/-]{8,}+"""),
    SpanPattern(
        "name",
        r"\p{Lu}",
        r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++(?:(?<!Mr|Ms|Mrs|Dr) \p{Lu}\p{Ll}++)++",
    ),
]

# Full-match format for each kind. Names have none, as any two capitalised words could be a name.
FORMAT_PATTERNS = {
    "email": r"^[^.].{0,63}(@|[\[(](?i:at)).{1,253}[.\]) ][A-Za-z]{2,}$",
    "ip": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$",
    "card": r"^([0-9]{13,19}|[0-9]{4}([ -][0-9]{3,6}){2,4})$",
    "phone": r"^(\+[0-9]{1,3}[ .-]?)?(\([0-9]{1,4}\) ?)?[0-9]{2,12}([ .-][0-9]{2,8}){0,4}$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{12,}$",
}
# Common false positives: a single repeated digit, a date, a repeated word or a placeholder.
DECOY_PATTERN = (
    r"^\D*+([0-9])(?:\D*+\1)++\D*+$|^(19|20)[0-9]{2}[-.][01][0-9][-.][0-3][0-9]"
    r"|^(\p{L}++) \3\b|(?i:xxxx|changeme|placeholder)"
)

# For each kind: a regex that extracts the lookup key, positive entries and negative entries.
GAZETTEERS = {
    "email": (
        r"^(?:info|sales|support|noreply|admin)\b|[a-z]++$",
        "com org net edu gov io de fr es uk br",
        "info sales support noreply admin png jpg",
    ),
    "ip": (r"^[0-9]+", "", "0 127 255"),
    # Issuer prefixes of the major card schemes, and prefixes that no scheme issues.
    "card": (
        r"^(?:4|[01789]|[0-9]{2})(?=.{11})",
        "4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 60 62 65",
        "0 1 7 8 9",
    ),
    "phone": (
        r"^\+[0-9]{1,3}\b|\b8(?:00|88)\b",
        "+1 +33 +34 +44 +49 +55 +81 +86 +91",
        "800 888",
    ),
    "ssn": (r"^.*", "", "078-05-1120 123-45-6789"),
    "secret": (r"^(?:akia|[a-z]{2,4}[_-])", "akia ghp_ gho_ sk- sk_ xoxb- xoxp-", ""),
    "name": (
        r"^\p{L}+",
        "ana anna carlos carmen claire daniel david elizabeth emma hans james jean jennifer john "
        "jose juan julia laura linda luis lukas maria marie mary michael paul peter pierre robert "
        "sarah sophie susan thomas william",
        "the this general public new north south east west united saint san apache creative",
    ),
}
# Context keywords preceding a span: cues indicate its kind, counter-cues indicate it is not PII.
CUE_PATTERNS = {
    "email": "e-?mail|contact|write to|reach me",
    "ip": "ip|address|client|host",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telefon|call|mobile|cell|fax",
    "ssn": "ssn|social security",
    "secret": "password|passwd|pwd|secret|token|api[_ ]?key|access[_ ]?key",
    "name": "mr|mrs|ms|dr|herr|frau|mme|señor|señora|dear|name is|signed",
}
COUNTER_CUE_PATTERN = (
    "version|order|invoice|isbn|sku|serial|tracking|commit|checksum|sha256|licensed?"
)


# Candidate extraction and labeling


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        value = substring(digits, -position, lit(1)).cast("int") * (2 - position % 2)
        return acc + when(value > 9, value - 9).otherwise(value)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _validate_checksum(
    span_pattern: SpanPattern, value: Column
) -> tuple[Column, Column]:
    """Return whether a span's digits are plausible (null if no check applies) and are valid."""
    digits = regexp_replace(value, "[^0-9]", "")
    if span_pattern.kind == "ip":
        in_range = value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
        return in_range, in_range
    if span_pattern.kind == "card":
        is_luhn_valid = bind_once(
            digits, lambda d: length(d).between(13, 19) & _passes_luhn(d)
        )
        return is_luhn_valid, (length(digits) >= 16) & is_luhn_valid
    if span_pattern.kind == "phone" and span_pattern.is_base:
        has_valid_length = length(digits).between(8, 15)
        return has_valid_length, has_valid_length
    return lit(None).cast("boolean"), lit(True)


def _build_candidate_fields(
    span_pattern: SpanPattern, value: Column, before: Column, after: Column
) -> list[Column]:
    """Build a candidate's `is_base`, `votes` (in `LABELERS` order) and surface-feature `traits`."""
    kind = span_pattern.kind
    is_plausible, is_valid = _validate_checksum(span_pattern, value)
    is_well_formed = (
        value.rlike(FORMAT_PATTERNS[kind])
        if kind in FORMAT_PATTERNS
        else lit(None).cast("boolean")
    )
    key_pattern, positives, negatives = GAZETTEERS[kind]
    lookup_key = regexp_extract(lower(value), key_pattern, 0)

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})\b(?:\W+(?:number|no|is|me|at|on))*\W*$"
        )

    votes = [
        is_well_formed.cast("int") * 2 - 1,
        is_plausible.cast("int") * 2 - 1,
        -value.rlike(DECOY_PATTERN).cast("int"),
        when(lookup_key.isin(positives.split()), 1).when(
            lookup_key.isin(negatives.split()), -1
        ),
        is_preceded_by(CUE_PATTERNS[kind]).cast("int"),
        -is_preceded_by(COUNTER_CUE_PATTERN).cast("int"),
    ]
    surface_features = [
        length(value) < 8,
        length(value) > 24,
        value.rlike("[ .-]"),
        before.rlike(r"[\p{L}\p{N}]\z"),
        after.rlike(r"^[\p{L}\p{N}]"),
    ]
    return [
        (lit(span_pattern.is_base) & is_valid).alias("is_base"),
        array([coalesce(vote, lit(0)) for vote in votes]).alias("votes"),
        array(surface_features).alias("traits"),
    ]


def _find_matches(text: Column, span_pattern: SpanPattern) -> Column:
    """Find the leftmost non-overlapping matches, each with its code point offsets and votes.

    Offsets and context are derived from the gaps between matches. Looking them up in the text
    would rescan it from the start for every match.
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(1))
            return bind_once(
                before,
                lambda context: struct(
                    lit(span_pattern.kind).alias("kind"),
                    (end - length(matches[i])).alias("start"),
                    end.alias("end"),
                    *_build_candidate_fields(span_pattern, matches[i], context, after),
                ),
            )

        strides = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(strides, operator.add), build_candidate)

    def locate_matches(matches: Column) -> Column:
        candidates = bind_once(
            split(text, span_pattern.pattern),
            lambda gaps: build_candidates(matches, gaps),
        )
        return when(size(matches) > 0, candidates)

    matches = when(
        text.rlike(span_pattern.hint),
        regexp_extract_all(text, lit(span_pattern.pattern), 0),
    )
    return bind_once(matches, locate_matches)


def extract_candidate_spans(text: Column) -> Column:
    """Extract all candidate spans, with `kind`, `start`, `end`, `is_base`, `votes` and `traits`."""
    matches_by_pattern = array(
        [_find_matches(text, span_pattern) for span_pattern in SPAN_PATTERNS]
    )
    return flatten(F.filter(matches_by_pattern, lambda matches: matches.isNotNull()))


def _build_features(candidate: Column) -> Column:
    """Build the feature vector: one-hot kind, positive and negative votes, and surface features."""
    flags = concat(
        array([candidate["kind"] == kind for kind in KINDS]),
        transform(candidate["votes"], lambda vote: vote > 0),
        transform(candidate["votes"], lambda vote: vote < 0),
        candidate["traits"],
    )
    return flags.cast("array<double>")


# Training


def _pii_posterior(reliabilities: dict[str, float], priors: dict[str, float]) -> Column:
    """Compute the posterior probability of PII from `kind`, `is_base` and `votes` (the E-step)."""

    def log_odds(probability: float) -> float:
        return math.log(probability / (1 - probability))

    prior_logits = lit([log_odds(priors[kind]) for kind in KINDS])
    margin = element_at(
        prior_logits, array_position(lit(KINDS), col("kind")).cast("int")
    ) + sum(
        col("votes")[index] * log_odds(reliabilities[name])
        for index, name in enumerate(LABELERS)
    )
    return (
        when(col("is_base"), 1.0)
        .when(array_max("votes") > 0, 1 / (1 + exp(-margin)))
        .otherwise(0.0)
    )


def _estimate_reliabilities(
    candidate_counts: DataFrame,
) -> tuple[dict[str, float], dict[str, float]]:
    """Estimate each labeler's reliability (vote accuracy) and each kind's PII prior using EM.

    Base spans are fixed as positives, and other candidates with no positive vote as negatives.
    These two groups anchor the estimate; the priors are computed over the remaining candidates.
    """
    reliabilities = dict.fromkeys(LABELERS, PRIOR_RIGHT / PRIOR_VOTES)
    priors = dict.fromkeys(KINDS, 0.5)
    n, posterior = col("count"), col("chance")
    is_unlabelled = ~col("is_base") & (array_max("votes") > 0)

    def smoothed_rate(hits: Column, condition: Column, prior_hits: float) -> Column:
        n_hits = F.sum(when(condition, n * hits).otherwise(0)) + prior_hits
        return n_hits / (F.sum(when(condition, n).otherwise(0)) + PRIOR_VOTES)

    votes = {name: col("votes")[index] for index, name in enumerate(LABELERS)}
    m_step_aggs = [
        smoothed_rate(
            when(vote > 0, posterior).otherwise(1 - posterior), vote != 0, PRIOR_RIGHT
        ).alias(name)
        for name, vote in votes.items()
    ] + [
        smoothed_rate(
            posterior, is_unlabelled & (col("kind") == kind), PRIOR_VOTES / 2
        ).alias(kind)
        for kind in KINDS
    ]
    for _ in range(MAX_EM_ROUNDS):
        scored = candidate_counts.withColumn(
            "chance", _pii_posterior(reliabilities, priors)
        )
        estimates = scored.agg(*m_step_aggs).first()
        max_delta = max(
            abs(estimates[name] - old) for name, old in (reliabilities | priors).items()
        )
        # Clip at 0.5 so that a worse-than-random labeler is ignored rather than inverted.
        reliabilities = {name: max(estimates[name], 0.5) for name in LABELERS}
        priors = {kind: estimates[kind] for kind in KINDS}
        if max_delta < EM_TOLERANCE:
            break
    return reliabilities, priors


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted linear PII classifier. Labeler reliabilities are stored for reference only."""

    weights: list[float]
    intercept: float
    reliabilities: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return a text's PII spans (`start`, `end`, `kind` and `is_base`), sorted by start.

        Offsets are in code points and end-exclusive. All base spans are included, even if they
        overlap. Other spans are included if they are classified as PII and not contained in a
        reported span. A null text has no spans.
        """

        def is_pii(candidate: Column) -> Column:
            terms = zip_with(
                _build_features(candidate), lit(self.weights), lambda x, w: x * w
            )
            margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
            return candidate["is_base"] | (margin > 0)

        def to_sort_key(span: Column) -> Column:
            return struct(
                span["start"],
                (-span["end"]).alias("back"),
                (~span["is_base"]).alias("is_added"),
                span["kind"],
            )

        def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span["is_added"]
                | (i == 0)
                | (-span["back"] > get(max_ends, i - 1)),
            )

        accepted = F.filter(extract_candidate_spans(text), is_pii)
        reported = bind_once(
            sort_array(transform(accepted, to_sort_key)),
            lambda spans: bind_once(
                prefix_scan(transform(spans, lambda span: -span["back"]), greatest),
                lambda max_ends: drop_nested_spans(spans, max_ends),
            ),
        )
        return transform(
            reported,
            lambda span: struct(
                span["start"].alias("start"),
                (-span["back"]).alias("end"),
                span["kind"].alias("kind"),
                (~span["is_added"]).alias("is_base"),
            ),
        )


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit a PII classifier on the candidate spans of all documents.

    Candidates are aggregated by kind, votes and traits, which have a fixed number of combinations,
    so the cost of the fit itself is independent of corpus size. If there are no candidates, the
    classifier accepts only base spans.
    """
    candidate_counts = (
        documents.select(inline(extract_candidate_spans(col("text"))))
        .groupBy("kind", "is_base", "votes", "traits")
        .count()
        .repartition(1)
        .checkpoint()
    )
    n_candidates = candidate_counts.agg(F.sum("count")).first()[0]
    if not n_candidates:
        return SpanClassifier(
            [0.0], -1.0, dict.fromkeys(LABELERS, PRIOR_RIGHT / PRIOR_VOTES)
        )
    reliabilities, priors = _estimate_reliabilities(candidate_counts)

    # Expand each soft label into two rows with nonzero weights, so both classes are always present.
    soft_label = 1e-6 + (1 - 2e-6) * _pii_posterior(reliabilities, priors)
    examples = candidate_counts.withColumn("label", explode(lit([0, 1]))).select(
        array_to_vector(_build_features(struct("kind", "votes", "traits"))).alias(
            "features"
        ),
        "label",
        (
            col("count") * when(col("label") == 1, soft_label).otherwise(1 - soft_label)
        ).alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (WEIGHT_VARIANCE * n_candidates),
        standardization=False,
        tol=1e-8,
    ).fit(examples)
    return SpanClassifier(
        model.coefficients.toArray().tolist(), model.intercept, reliabilities
    )


# Detection and redaction


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a `personal_spans` column in the format returned by `SpanClassifier.spans`.

    Each row is scored independently on its full text, so IDs may be null or duplicated. Empty
    input returns no rows.
    """
    return documents.withColumn("personal_spans", classifier.spans(col("text")))


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    Empty input returns no rows.
    """

    def replace_spans(spans: Column, max_ends: Column, utf32: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan. The prepended BOM sets the byte order.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(element_at(max_ends, -1), length("text"))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    def redact_text(spans: Column) -> Column:
        result = bind_once(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: bind_once(
                encode("text", "UTF-32"),
                lambda utf32: replace_spans(spans, max_ends, utf32),
            ),
        )
        return when(size(spans) > 0, result).otherwise(col("text"))

    return documents.withColumn(
        "text", bind_once(classifier.spans(col("text")), redact_text)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of its base spans.

    `spans` is a comma-separated list of `kind:start:end`, ordered by kind and then by start.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    annotated = find_personal_data(documents, fit_span_classifier(documents))

    def serialise_spans(spans: Column) -> Column:
        by_kind = [F.filter(spans, lambda span: span["kind"] == kind) for kind in KINDS]
        entries = transform(
            concat(*by_kind),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    base_spans = F.filter("personal_spans", lambda span: span["is_base"])
    counts = {
        kind: size(F.filter(base_spans, lambda s: s["kind"] == kind))
        for kind in BASE_KINDS
    }
    return annotated.select(
        "doc_id",
        *[count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()],
        sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(col("personal_spans")).alias("spans"),
    )
