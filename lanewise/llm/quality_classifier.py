"""Document quality classifier, trained on document-level labels with attention over passages.

Each document is a bag of passages, as in multiple instance learning. The model learns which passages determine
the label, so one low-quality section in a long text is not averaged out. Feature extraction runs on the
executors for both the bounded training sample and the corpus; scoring needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.folders import Folder
from lanewise.llm.attention import GatedAttention
from lanewise.llm.corpus import sample_by_hash, text_or_empty
from lanewise.llm.tasks import map_rows, map_values
from lanewise.operators.lookup import Lookup
from lanewise.session import checkpoint

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 12_000
MAX_TRAINING_PASSAGES = 150_000
TRAINING_STEPS = 2_000

# One class per printable ASCII character, followed by classes for control bytes, UTF-8 continuation bytes,
# and the lead bytes of two-, three- and four-byte UTF-8 sequences.
_BYTE_CLASSES = np.array(
    [95] * 32 + list(range(95)) + [95] + [96] * 64 + [97] * 32 + [98] * 16 + [99] * 16
)
_N_BYTE_CLASSES = 100
_N_WORD_BUCKETS = 64
_N_SHAPES = 3
FEATURES = _N_BYTE_CLASSES + _N_WORD_BUCKETS + _N_SHAPES
_WORDS_AT_ONCE = 1024 * PASSAGE_WORDS


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> GatedAttention:
    """Train the model on ``labels``, which has columns ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Whole documents are sampled by hash, up to ``max_documents`` documents and ``max_passages`` passages
    (334 bytes each) in total. Only this sample is collected to the driver for training. Labels that are null,
    have a null id or match no document are ignored, and conflicting labels are averaged. Duplicate rows count
    once. If there are no valid labels, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    matched = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    sampled = sample_by_hash(
        checkpoint(matched.select("doc_id", "label", sample_hash)),
        F.col("draw"),
        max_documents,
    )
    # At most ``max_documents`` rows are broadcast.
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    examples = texts.select(
        F.xxhash64("draw", "text").alias("draw"), "label", "text"
    ).distinct()
    bags = checkpoint(
        map_rows(
            examples,
            _build_bags,
            "draw long, label double, n_passages long, passages binary",
        )
    )

    bag_sizes = bags.filter(F.col("n_passages") <= max_passages).select(
        "draw", "n_passages"
    )
    running_total = F.sum("n_passages").over(Window.orderBy("draw"))
    cumulative_sizes = (
        bag_sizes.orderBy("draw")
        .limit(max_documents)
        .withColumn("so_far", running_total)
    )
    within_budget = Lookup(
        cumulative_sizes.filter(F.col("so_far") <= max_passages).select("draw"),
        ["draw"],
    )
    rows = sorted(within_budget.join(bags, "left_semi").collect())
    model = GatedAttention.untrained(FEATURES, seed=seed)
    if not rows:
        return model
    passages = [
        np.frombuffer(row.passages, np.float16).reshape(-1, FEATURES) for row in rows
    ]
    return model.trained(
        passages, np.array([row.label for row in rows]), steps, seed=seed
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_passages`` and ``key_passage`` (zero-based index of the top-attention passage).

    The score uses every passage and depends only on the text, so ids and duplicates have no effect.
    Null, empty and blank texts count as one empty passage. Ties in attention go to the first passage.
    Existing output columns are overwritten, and an empty corpus returns no rows.
    """
    score_fn = partial(_score_texts, model=model)
    scored = map_values(
        text_or_empty().cast("binary"),
        score_fn,
        "score double, n_passages long, key_passage long",
    )
    return docs.withColumns(
        {name: scored[name] for name in ("score", "n_passages", "key_passage")}
    )


def save_quality_model(spark: SparkSession, model: GatedAttention, path: str) -> None:
    """Save the weights so later corpora are scored consistently. The folder must not already contain weights."""
    weights = {name: values.tolist() for name, values in model._asdict().items()}
    Folder(spark, path).add_text("weights.json", json.dumps(weights))


def load_quality_model(spark: SparkSession, path: str) -> GatedAttention:
    """Load a saved model for scoring."""
    weights = json.loads(Folder(spark, path).read_text("weights.json"))
    return GatedAttention(
        **{name: np.array(values) for name, values in weights.items()}
    )


def extract_passage_features(text: bytes) -> np.ndarray:
    """Return one row of FEATURES values per PASSAGE_WORDS words of a UTF-8 text, and always at least one row."""
    words = text.split()
    batches = [
        _extract_features(words[start : start + _WORDS_AT_ONCE])
        for start in range(0, len(words), _WORDS_AT_ONCE)
    ]
    return np.concatenate(batches) if batches else np.zeros((1, FEATURES))


def _extract_features(words: list[bytes]) -> np.ndarray:
    """Compute each passage's square-root byte class and word hash frequencies, length and repetition rates."""
    passages = [
        b" ".join(words[start : start + PASSAGE_WORDS])
        for start in range(0, len(words), PASSAGE_WORDS)
    ]
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    byte_passage_ids = np.repeat(
        np.arange(len(passages)), [len(passage) for passage in passages]
    )
    word_passage_ids = np.arange(len(words)) // PASSAGE_WORDS

    def compute_sqrt_frequencies(
        passage_ids: np.ndarray, classes: np.ndarray, width: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * width + classes, minlength=len(passages) * width
        ).reshape(-1, width)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    def compute_adjacent_repeat_rate(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                word_passage_ids[1:][values[1:] == values[:-1]], minlength=len(passages)
            )
            / n_words
        )

    n_words = np.bincount(word_passage_ids)
    passage_word_keys = (word_passage_ids << 32) | hashes
    byte_classes = _BYTE_CLASSES.take(np.frombuffer(b"".join(passages), np.uint8))
    return np.column_stack(
        (
            compute_sqrt_frequencies(byte_passage_ids, byte_classes, _N_BYTE_CLASSES),
            compute_sqrt_frequencies(
                word_passage_ids, hashes % _N_WORD_BUCKETS, _N_WORD_BUCKETS
            ),
            n_words / PASSAGE_WORDS,
            compute_adjacent_repeat_rate(passage_word_keys),
            compute_adjacent_repeat_rate(np.sort(passage_word_keys)),
        )
    )


def _build_bags(rows: Iterator[tuple]) -> Iterator[tuple]:
    for sample_hash, label, text in rows:
        passages = extract_passage_features(text)
        yield sample_hash, label, len(passages), passages.astype(np.float16).tobytes()


def _score_texts(texts: Iterator[bytes], model: GatedAttention) -> Iterator[tuple]:
    bag_offsets = np.zeros(1, np.int64)
    for text in texts:
        output = model.forward(extract_passage_features(text), bag_offsets)
        yield float(output.scores[0]), len(output.attention), int(
            output.attention.argmax()
        )
