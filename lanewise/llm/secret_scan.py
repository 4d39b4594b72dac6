"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The patterns match anything that looks machine-generated or is assigned to a name like ``password``, including
commit hashes, identifiers and placeholders. The forest is trained on a hand-labelled sample from
``find_secret_candidates``, using length, character transitions, dictionary coverage, path and context words.
Texts are scanned map-side, and Spark ML handles training and scoring.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.folders import Folder
from lanewise.llm.corpus import (
    KEY_TYPE,
    document_key,
    sample_by_hash,
    text_or_empty,
    join_results,
)
from lanewise.llm.redaction import redact_spans
from lanewise.llm.tasks import map_rows, map_values
from lanewise.operators.lookup import SparseLookup
from lanewise.session import checkpoint, checkpoint_with_metrics

CONTEXT_CHARS = 48
MAX_TRAINING_FINDINGS = 20_000

_DICTIONARY_WORDS = 20_000
_CONTEXT_WORDS = 64
_MIN_WORD_COUNT = 3
_SHORTEST_WORD, _LONGEST_WORD = 4, 16

# Substrings of variable names that typically hold credentials.
_SECRET_NAMES = ("auth", "credential", "key", "pass", "pwd", "secret", "token")

# Access key prefixes of well-known services.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Within JSON or source code, a private key's line breaks are escaped. An encrypted key begins with header lines.
_GAP, _BASE64 = r"(?:\s|\\[nr])", "[A-Za-z0-9+/=]"
_KEY_HEADERS = rf"(?:[A-Za-z-]{{1,32}}+: [^\n\\]{{1,128}}+{_GAP}++){{0,8}}+"

# Each rule is (markers, regex). The regex runs only on texts containing a marker; its matched group is the finding.
_RULES = {
    "private_key": (
        ("-----BEGIN",),
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----{_GAP}*+{_KEY_HEADERS}"
        rf"(?=(?:{_BASE64}|{_GAP}){{40}})({_BASE64}++(?:{_GAP}++{_BASE64}++)*+)",
    ),
    "url_password": (("://",), r"://[^\s/:@]{0,64}+:([^\s/@]{4,}+)@"),
    "service_key": (_KEY_PREFIXES, rf"\b((?:{'|'.join(_KEY_PREFIXES)})[\w-]{{16,}}+)"),
    "web_token": (("eyJ",), r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++)"),
    "authorization": (
        ("Basic ", "Bearer "),
        r"\b(?:Basic|Bearer) ([\w+/~-]{12,}+(?:\.[\w+/~-]++)*+={0,2})",
    ),
    "assignment": (
        ("=", ":"),
        r"""[:=][ \t]{0,4}+(?!["']?(?:Basic|Bearer|-----BEGIN) )"""
        r"""(?:"([^"\n]{6,128}+)"|'([^'\n]{6,128}+)'|["']?([^\s"',;]{6,}+))""",
    ),
    "random_token": (
        tuple("0123456789"),
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])([\w+/-]++={0,2})",
    ),
}
_ASSIGNED_NAME = (
    rf"""(?i)(?:{"|".join(_SECRET_NAMES)})[\w.-]{{0,24}}["']?[ \t]{{0,4}}\Z"""
)


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and its feature vocabularies. Without a forest, every finding scores 1."""

    forest: RandomForestClassificationModel | None = None
    dictionary: frozenset[str] = frozenset()
    context_words: tuple[str, ...] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filter to a new folder. ``words.json`` is written last, so a partial save cannot be loaded."""
        folder = Folder(spark, path)
        if folder.holds_data():
            raise FileExistsError(f"{path} is not empty")
        if self.forest is not None:
            self.forest.save((folder / "forest").path)
        vocabularies = {
            "dictionary": sorted(self.dictionary),
            "context": self.context_words,
        }
        folder.add_text("words.json", json.dumps(vocabularies))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretFilter:
        """Load a saved filter from ``path``."""
        folder = Folder(spark, path)
        vocabularies = json.loads(folder.read_text("words.json"))
        model_dir = folder / "forest"
        forest = (
            RandomForestClassificationModel.load(model_dir.path)
            if model_dir.exists()
            else None
        )
        return cls(
            forest,
            frozenset(vocabularies["dictionary"]),
            tuple(vocabularies["context"]),
        )

    def features(self) -> Column:
        """Build a finding's feature vector from its ``value``, ``path``, ``before`` and ``after`` columns."""
        value_features = map_values(
            _column_or_empty("value"),
            partial(_extract_value_features, dictionary=self.dictionary),
            "array<double>",
        )
        contexts = F.array_repeat(_context_words(), len(self.context_words))
        vocabulary = F.lit(list(self.context_words)).cast("array<string>")
        context_features = F.zip_with(
            contexts,
            vocabulary,
            lambda words, word: F.array_contains(words, word).cast("double"),
        )
        return array_to_vector(F.concat(value_features, context_features))

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that each finding is a real secret."""
        if self.forest is None:
            return findings.withColumn("score", F.lit(1.0))
        model_input = findings.select(
            F.struct("*").alias("finding"), self.features().alias("features")
        )
        scored_finding = F.col("finding").withField(
            "score", vector_to_array(F.col("probability"))[1]
        )
        return self.forest.transform(model_input).select(
            F.inline(F.array(scored_finding))
        )


def find_secret_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one (doc_id, path, rule, start, end, value, before, after) row per span that may be a secret.

    Offsets are zero-based code point positions with exclusive ends. Overlaps are resolved by earliest start,
    then longest match, then rule order. Null and empty texts produce no findings. Each row is scanned in full
    and independently, so null ids and paths are passed through and duplicate rows produce duplicate findings.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    return _find_keyed_candidates(docs, path).select("key.doc_id", "*").drop("key")


def train_secret_filter(
    findings: DataFrame,
    max_findings: int = MAX_TRAINING_FINDINGS,
    trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on rows from ``find_secret_candidates`` labelled with a boolean ``is_secret`` column.

    At most ``max_findings`` distinct findings are sampled by hash. The dictionary holds the words that recur in
    and around them; path and context words are selected by their association with the label. Unlabelled findings
    are ignored, and other nulls become empty strings. Unless both classes are present, the filter removes nothing.
    """
    columns = [
        _column_or_empty(name).alias(name)
        for name in ("value", "path", "before", "after")
    ]
    labelled = (
        findings.select(*columns, F.col("is_secret").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *labelled.columns)
    # Fixed partitioning and row order make training reproducible on any cluster.
    repartitioned = sample_by_hash(
        checkpoint(labelled), sample_hash, max_findings
    ).repartition(8)
    sample, n_secrets, n_findings = checkpoint_with_metrics(
        repartitioned.sortWithinPartitions(sample_hash),
        F.count_if(F.col("label") == 1),
        F.count("*"),
    )
    if n_secrets in (0, n_findings):
        return SecretFilter()
    words = _split_alpha_words(
        F.concat_ws(" ", "before", "value", "after"), f"{{{_SHORTEST_WORD},}}"
    )
    dictionary = frozenset(
        _select_top_words(sample, words, F.count("*"), _DICTIONARY_WORDS)
    )
    chi_square = (
        F.sum("label") - F.count("*") * (n_secrets / n_findings)
    ) ** 2 / F.count("*")
    context_words = tuple(
        _select_top_words(sample, _context_words(), chi_square, _CONTEXT_WORDS)
    )
    features = SecretFilter(None, dictionary, context_words).features()
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=14, featureSubsetStrategy="onethird", seed=seed
    )
    forest = classifier.fit(
        checkpoint(sample.select("label", features.alias("features")))
    )
    # Copy the model to drop its training summary, which references the session and cannot be serialised to tasks.
    return SecretFilter(forest.copy(), dictionary, context_words)


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: Column | str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return all candidates with the filter's ``score`` and an ``is_secret`` flag for ``score >= min_score``."""
    return secret_filter.score(find_secret_candidates(docs, path)).withColumn(
        "is_secret", F.col("score") >= min_score
    )


def redact_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: Column | str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_secrets`` and ``redacted_text``, in which each secret is replaced with ``<SECRET>``.

    Secrets are detected as in ``scan_secrets``; rejected candidates stay in the text. Null and empty texts produce
    an empty string. Each row's result depends only on its text and path, regardless of its id or any duplicates.
    Existing columns with the same names as the output columns are overwritten, and an empty corpus returns no rows.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "n_secrets": F.size(spans).cast("long"),
            "redacted_text": redact_spans(text_or_empty(), spans),
        }

    scored = secret_filter.score(_find_keyed_candidates(docs, path))
    spans = F.sort_array(
        F.collect_set(F.struct("start", "end", F.lit("secret").alias("kind")))
    )
    secrets = (
        scored.filter(F.col("score") >= min_score)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    return join_results(
        docs, secrets, build_output_columns, SparseLookup, document_key(path)
    )


def _find_keyed_candidates(docs: DataFrame, path: Column | str) -> DataFrame:
    path = F.col(path) if isinstance(path, str) else path
    texts = docs.select(
        document_key(path),
        path.cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    finding_schema = (
        "rule string, start long, end long, value string, before string, after string"
    )
    return map_rows(
        texts, _extract_candidates, f"key {KEY_TYPE}, path string, {finding_schema}"
    )


def _extract_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
    patterns = {
        rule: re.compile(pattern, re.ASCII) for rule, (_, pattern) in _RULES.items()
    }
    for key, path, text in rows:
        applicable_rules = (
            rule
            for rule, (markers, _) in _RULES.items()
            if any(marker in text for marker in markers)
        )
        matches = (
            (rule, match)
            for rule in applicable_rules
            for match in _iter_matches(rule, patterns[rule], text)
        )
        spans = [(*match.span(match.lastindex), rule) for rule, match in matches]
        prev_end = 0
        for start, end, rule in sorted(spans, key=lambda span: (span[0], -span[1])):
            if start >= prev_end:
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                yield key, path, rule, start, end, text[start:end], before, after
                prev_end = end


def _iter_matches(rule: str, pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Yield a rule's matches. Assignments are located by ``:`` or ``=`` first, as these are far rarer than letters."""
    if rule != "assignment":
        yield from pattern.finditer(text)
        return
    prev_end = 0
    for operator in re.finditer("[:=]", text):
        name_match = operator.start() >= prev_end and re.search(
            _ASSIGNED_NAME, text[max(operator.start() - 40, 0) : operator.start()]
        )
        if name_match and (match := pattern.match(text, operator.start())):
            yield match
            prev_end = match.end()


def _column_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _split_alpha_words(text: Column, quantifier: str = "+") -> Column:
    """Extract lowercase alphabetic words from the text, splitting on camel case boundaries."""
    spaced = F.regexp_replace(text, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return F.regexp_extract_all(F.lower(spaced), F.lit(rf"\p{{L}}{quantifier}"), 0)


def _context_words() -> Column:
    """Return the path's words, the three words before the finding and the two after it, each prefixed by its origin."""

    def add_prefix(prefix: str, words: Column) -> Column:
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.concat(
        add_prefix("path", _split_alpha_words(_column_or_empty("path"))),
        add_prefix(
            "before",
            F.slice(F.reverse(_split_alpha_words(_column_or_empty("before"))), 1, 3),
        ),
        add_prefix(
            "after", F.slice(_split_alpha_words(_column_or_empty("after")), 1, 2)
        ),
    )


def _select_top_words(
    findings: DataFrame, words: Column, score: Column, limit: int
) -> list[str]:
    """Return the top ``limit`` words by the aggregate ``score``, among those meeting the minimum frequency."""
    by_word = findings.select(
        "label", F.explode(F.array_distinct(words)).alias("word")
    ).groupBy("word")
    scored = by_word.agg(F.count("*").alias("count"), score.alias("merit")).filter(
        F.col("count") >= _MIN_WORD_COUNT
    )
    return [
        row.word
        for row in scored.orderBy(F.desc("merit"), "word").limit(limit).collect()
    ]


def _extract_value_features(
    values: Iterator[str], dictionary: frozenset[str]
) -> Iterator[list[float]]:
    """Yield each value's length, entropy, dictionary coverage and character transition frequencies.

    Transitions cover repeats, code point increments and each pair of classes (lowercase, uppercase, digit, other).
    """
    for value in values:
        length = max(len(value), 1)
        entropy = sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        )
        delta_counts = Counter(
            ord(second) - ord(first) for first, second in pairwise(value)
        )
        class_pair_counts = Counter(
            4 * _classify_character(first) + _classify_character(second)
            for first, second in pairwise(value)
        )
        transition_counts = (
            delta_counts[0],
            delta_counts[1],
            *(class_pair_counts[pair_id] for pair_id in range(16)),
        )
        coverage = _max_dictionary_coverage(value.lower(), dictionary) / length
        yield [
            len(value),
            entropy,
            coverage,
            *(count / max(length - 1, 1) for count in transition_counts),
        ]


def _classify_character(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _max_dictionary_coverage(value: str, dictionary: frozenset[str]) -> int:
    """Return the maximum number of characters that non-overlapping dictionary words can cover."""
    best = [0]
    for end in range(1, len(value) + 1):
        lengths = range(_SHORTEST_WORD, min(_LONGEST_WORD, end) + 1)
        best.append(
            max(
                [
                    best[-1],
                    *(
                        best[end - n] + n
                        for n in lengths
                        if value[end - n : end] in dictionary
                    ),
                ]
            )
        )
    return best[-1]
