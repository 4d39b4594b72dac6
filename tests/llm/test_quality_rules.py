from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.llm import queries
from lanewise.llm.quality_rules import (
    apply_quality_rules,
    extract_domain,
    drop_low_quality,
    evaluate_hosts,
)
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_texts,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows, disable_broadcast_joins


def compute_reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 20 or 100 * len(
        repeated_positions
    ) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_report_matches_reference_metrics_and_agrees_with_labels(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    sample_texts = read_texts(sample_dir)
    fragments, weights = [
        "a ",
        "b ",
        "\n",
        "\r\n",
        "#😀",
        "\x0b",
        "\N{NO-BREAK SPACE}",
    ], [9, 9, 2, 1, 1, 1, 1]
    random_rows = [
        (-length, "".join(rng.choices(fragments, weights, k=length)))
        for length in range(1, 300)
    ]
    data_dir = write_corpus(
        tmp_path, [*sample_texts.items(), *random_rows, (-300, None), (-301, "")]
    )
    actual = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for doc_id, text in read_texts(data_dir).items():
        assert tuple(actual[doc_id])[1:7] == compute_reference_metrics(text)
    assert not any(row.kept and row.base_failed for row in actual.values())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    label_matches = [
        actual[row["doc_id"]].kept == row["quality"]
        for row in labels
        if actual[row["doc_id"]].n_words >= 20
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_failed_rules_are_reported_by_name_and_boundary_values_pass(spark):
    repeated = generate_text("twice", 15)
    texts = [
        generate_text(0, 20),
        generate_text(1, 19),
        f"{repeated} {generate_text(2, 70)} {repeated}",
        f"{repeated} {generate_text(3, 69)} {repeated}",
    ]
    texts += [
        generate_text(4).replace(" ", " | "),
        generate_text(5) + "\nmenu" * 7,
        generate_text(6).upper().replace(" ", "!! "),
    ]
    actual = collect_by_id(
        apply_quality_rules(create_corpus_df(spark, texts)), "failed_rules"
    )
    expected = [
        [],
        ["too_short"],
        [],
        ["repetitive"],
        ["symbols"],
        ["duplicate_lines"],
        ["shouting"],
    ]
    assert [actual[doc_id][0] for doc_id in range(len(texts))] == expected


def test_rejects_large_low_quality_host_but_not_small_or_null_hosts(spark):
    counts_by_host = {"spam": (90, 10), "unlucky": (3, 1), None: (90, 10)} | {
        f"good{n}": (n, 30) for n in range(8)
    }
    rows = [
        (text, host)
        for host, (n_bad, n_good) in counts_by_host.items()
        for text in ["junk"] * n_bad + [generate_text(host)] * n_good
    ]
    docs = create_corpus_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    with disable_broadcast_joins(spark):
        retained_counts = dict(
            drop_low_quality(docs).groupBy("source").count().collect()
        )
    assert retained_counts == {
        host: n_good for host, (_, n_good) in counts_by_host.items() if host != "spam"
    }


def test_beta_prior_is_estimated_from_host_failure_rates(spark):
    rng = random.Random(0)
    failure_rates = {f"host{i}": rng.betavariate(2, 8) for i in range(800)}
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in failure_rates.items()
        for _ in range(rng.randint(5, 60))
    ]
    hosts_df = evaluate_hosts(
        spark.createDataFrame([*outcomes, ("new", True)], "host string, failed boolean")
    )
    assert hosts_df.filter("host = 'new'").first().host_failure_rate == pytest.approx(
        (2 + 1) / (10 + 1), abs=0.02
    )


def test_hosts_can_be_extracted_from_urls_and_duplicate_rows_keep_their_own_host(spark):
    urls = ["https://WWW.Example.org/a", "http://example.org:80/b", "not a url", None]
    docs = create_corpus_df(spark, [(None, generate_text(0), url) for url in urls])
    assert collect_sorted_rows(docs.select(extract_domain(F.col("source")))) == [
        (None,),
        (None,),
        ("example.org",),
        ("example.org",),
    ]
    result_df = apply_quality_rules(docs, extract_domain(F.col("source")))
    assert (
        collect_sorted_rows(result_df, "host_failure_rate", "kept")
        == [(None, True)] * 2 + [(0.125, True)] * 2
    )
