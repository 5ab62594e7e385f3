"""Secret detection using only built-in Spark SQL functions.

Three regex rules match well-known credential formats. In addition, every long run of key-like characters is scored by
two character-level Markov chains, one trained on random strings and one on ordinary identifiers, and is flagged if the
log-likelihood ratio favours the first. Scanning is a projection: no shuffle, and no Python on the executors.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import text_or_empty

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# State 0 is the start of a string, or any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1

# Common words in source code and configuration, used to generate realistic identifiers.
CODE_WORDS = """
    abstract access account add aggregate all and api application args array async attribute auth backup base batch
    binary block body boolean buffer builder by byte cache callback channel check child class client close code column
    command config connection constant context convert copy count create current data database date debug decoder
    default delete directory document driver dynamic element empty enabled engine entry equal error event exception
    execute expression factory feature field file filter find first flag float format frame from function generator get
    global graph group handler hash header helper http id image index info init input instance int32 interface invalid
    is item iterator job join json key label layout length level limit list load local lock logger manager map max
    memory message method min model module name network next node null number object of offset on option order output
    package page parameter parser path policy pool process project property provider proxy public query queue range
    reader record reference register remove request resource response result row run schema search select service
    session set size socket sort source sql stack start state storage stream string support switch system table task
    test text thread timeout to token transform type unknown update url user utf8 utils value vector version view
    warning weight window with worker wrapper writer zone
""".split()


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture `group` is the secret and must end the match. Secrets under `min_length` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
MIN_LENGTH = 20
MIN_RATIO = 0.5


@dataclass(frozen=True)
class MarkovModel:
    """Log-likelihood ratios (random versus ordinary strings) for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        ratios = F.split(
            F.lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return F.aggregate(
            _transition_ids(value),
            F.lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def train_markov_model(samples: DataFrame, smoothing: float = 0.5) -> MarkovModel:
    """Fit the model by counting character transitions in `samples` (string `value`, boolean `is_random`).

    Rows with a null are ignored and duplicates are counted each time. If either label is missing, the model flags
    nothing.
    """
    padded = F.concat(
        F.lit(" "), F.regexp_replace("value", f"(?s)(?!{_KEY_CHARACTER}).", " ")
    )
    bigrams = F.explode(F.regexp_extract_all(padded, F.lit("(?=(..))"), 1)).alias(
        "pair"
    )
    bigram_counts = (
        samples.select("is_random", bigrams)
        .dropna()
        .groupBy("is_random", "pair")
        .count()
    )
    counts, totals = Counter(), Counter()
    for label, bigram, count in bigram_counts.collect():
        from_state, to_state = (ALPHABET.find(character) + 1 for character in bigram)
        counts[label, from_state * _NUM_STATES + to_state] = count
        totals[label, from_state] += count
    if len({label for label, _ in totals}) < 2:
        return MarkovModel((0.0,) * _NUM_STATES**2)

    def probability(label: bool, transition: int) -> float:
        return (counts[label, transition] + smoothing) / (
            totals[label, transition // _NUM_STATES] + smoothing * _NUM_STATES
        )

    return MarkovModel(
        tuple(
            math.log(probability(True, i) / probability(False, i))
            for i in range(_NUM_STATES**2)
        )
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic training samples from at most `max_documents` documents of an unlabelled corpus.

    Negative samples are phrases in common naming conventions: half taken from the documents and half built from
    `CODE_WORDS`. Positive (random) samples are digests of the phrases in common key encodings. Text matched by `RULES`
    is excluded.
    """
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = (
        docs.where(sample_key < 2 * max_documents / max(docs.count(), 1))
        .orderBy(sample_key, "text")
        .limit(max_documents)
    )
    redacted = F.regexp_replace(
        text_or_empty(), "|".join(f"(?:{rule.pattern})" for rule in RULES), " "
    )
    phrases = F.regexp_extract_all(
        redacted, F.lit("[A-Za-z]++[^A-Za-z]*+[A-Za-z]*+[^A-Za-z]*+[A-Za-z]*+"), 0
    )
    texts = sampled.select("text").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    phrases = texts.select(F.explode(phrases).alias("phrase"))
    phrase_words = F.regexp_extract_all(F.lower("phrase"), F.lit("[a-z]+|[0-9]+"), 0)
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_words = F.array(
        *(
            vocabulary[F.pmod(F.hash("phrase", F.lit(i)), len(CODE_WORDS))]
            for i in range(3)
        )
    )
    parts = phrases.select(
        F.when(F.xxhash64("phrase") < 0, phrase_words)
        .otherwise(code_words)
        .alias("words"),
        F.sha2("phrase", 256).alias("hex"),
        F.crc32("phrase").alias("number"),
    )

    space_separated = F.array_join("words", " ")
    number = F.col("number")
    identifiers = F.array(
        space_separated,
        F.replace(F.initcap(space_separated), F.lit(" ")),
        F.array_join("words", "_"),
        F.upper(F.array_join("words", "_")),
        F.concat_ws("-", "words", number % 10_000, number % 13),
        F.concat_ws("/", "words", number),
    )
    base64 = F.base64(F.unhex("hex"))
    keys = F.array(
        "hex",
        F.upper("hex"),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base64),
        F.lower(base64),
    )
    labelled = (
        F.struct(
            F.get(styles, (number % F.size(styles)).cast("int")).alias("value"),
            F.lit(label).alias("is_random"),
        )
        for styles, label in ((identifiers, False), (keys, True))
    )
    return parts.select(F.inline(F.array(*labelled)))


def calibrate_min_ratio(
    model: MarkovModel, held_out: DataFrame, false_positive_rate: float = 0.01
) -> float:
    """Return the `min_ratio` that gives `false_positive_rate` on negative samples of at least `MIN_LENGTH` characters.

    `held_out` has the same schema as the input to `train_markov_model` and must not have been used for training. The
    result is at least 0 (even odds), and falls back to `MIN_RATIO` if there are no eligible samples.
    """
    negatives = held_out.where(~F.col("is_random") & (F.length("value") >= MIN_LENGTH))
    ratio_per_char = model.log_likelihood_ratio(F.col("value")) / F.length("value")
    (threshold,) = negatives.select(
        F.percentile_approx(ratio_per_char, 1 - false_positive_rate)
    ).first()
    return MIN_RATIO if threshold is None else max(threshold, 0.0)


def with_secrets(
    docs: DataFrame,
    model: MarkovModel,
    min_length: int = MIN_LENGTH,
    min_ratio: float = MIN_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, the (`start`, `end`, `kind`) spans found in `text`, as 0-based, end-exclusive code point offsets.

    Matches of the same kind are leftmost and non-overlapping. Spans are sorted by start, with ties in `RULES` order.
    The `random` kind marks runs of at least `min_length` key characters that contain a letter, have a per-character
    log-likelihood ratio above `min_ratio`, and do not exactly duplicate a secret found by a rule.

    An assignment span covers only the value, which is the part to mask. With `whole_matches` it starts at the keyword.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed independently, so duplicates
    are preserved. Other columns pass through, but an existing `secrets` column is replaced. Empty input yields no rows.
    """

    def looks_random(value: Column) -> Column:
        return value.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(value) > min_ratio * F.length(value)
        )

    def merge_spans(span_arrays: Column) -> Column:
        rule_spans = [span_arrays[index] for index in range(len(RULES))]
        value_spans = F.transform(
            F.concat(*rule_spans),
            lambda span: span.withField("match_start", span.start),
        )
        spans_by_kind = F.array(
            *rule_spans, F.array_except(span_arrays[len(RULES)], value_spans)
        )
        start_field = "match_start" if whole_matches else "start"
        ranked = F.transform(
            spans_by_kind,
            lambda spans, rank: F.transform(
                spans, lambda span: F.array(span[start_field], rank, span.end)
            ),
        )
        kinds = F.lit([*(rule.kind for rule in RULES), RANDOM_KIND])
        return F.transform(
            F.sort_array(F.flatten(ranked)),
            lambda span: F.struct(
                span[0].alias("start"),
                span[2].alias("end"),
                kinds[span[1]].alias("kind"),
            ),
        )

    text = F.coalesce("text", F.lit(""))
    random_rule = SecretRule(
        RANDOM_KIND, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length},}}+={{0,2}}"
    )
    span_arrays = F.array(
        *(_find_spans(text, rule) for rule in RULES),
        _find_spans(text, random_rule, looks_random),
    )
    return docs.withColumn("secrets", _evaluate_once(span_arrays, merge_spans))


def redact_secrets(mask: str = "*") -> Column:
    """Return `text` with every character inside a `secrets` span replaced by `mask`."""

    def find_gaps(positions: Column) -> Column:
        lower_bounds = F.array_prepend(positions, -1)
        upper_bounds = F.array_append(positions, F.length("text"))
        return F.arrays_zip(lower_bounds.alias("after"), upper_bounds.alias("to"))

    def get_unmasked_parts(characters: Column) -> Column:
        masked_positions = F.flatten(
            F.transform("secrets", lambda span: F.sequence(span.start, span.end - 1))
        )
        gaps = _evaluate_once(
            F.sort_array(F.array_distinct(masked_positions)), find_gaps
        )
        return F.transform(
            gaps, lambda gap: F.slice(characters, gap.after + 2, gap.to - gap.after - 1)
        )

    parts = F.transform(
        _evaluate_once(F.split("text", ""), get_unmasked_parts),
        lambda part: F.array_join(part, ""),
    )
    return F.when(F.size("secrets") > 0, F.array_join(parts, mask)).otherwise(
        F.col("text")
    )


def _find_spans(
    text: Column, rule: SecretRule, predicate=lambda value: F.lit(True)
) -> Column:
    """Return the spans of `text` that match `rule` and satisfy `predicate`.

    Spark only returns the matches and the gaps between them, so offsets are computed as running sums of their lengths.
    """

    def to_span(match: Column) -> Column:
        start = match.end - F.length(match.value)
        match_start = match.end - F.length(match.whole)
        return F.struct(
            start.alias("start"),
            match.end.alias("end"),
            match_start.alias("match_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = _running_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = F.transform(
            matches, lambda match: F.regexp_extract(match, rule.pattern, rule.group)
        )
        valid_matches = F.filter(
            F.arrays_zip(
                matches.alias("whole"), values.alias("value"), ends.alias("end")
            ),
            lambda match: (F.length(match.value) >= rule.min_length)
            & predicate(match.value),
        )
        return F.when(
            F.size(matches) > 0, F.transform(valid_matches, to_span)
        ).otherwise(F.array())

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches
    )


def _running_sums(values: Column) -> Column:
    """Compute prefix sums in O(n log n) by doubling the stride. Appending to an array would be O(n^2)."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return _evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, add_stride
        ),
    )


def _transition_ids(value: Column) -> Column:
    """Return a string's Markov transitions, each encoded as `from_state * _NUM_STATES + to_state`."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    states = F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(ALPHABET))
    )
    return F.when(value != "", _evaluate_once(states, encode_transitions)).otherwise(
        F.array()
    )


def _evaluate_once(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
