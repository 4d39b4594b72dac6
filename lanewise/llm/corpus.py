"""Document keys, and helpers for joining per-document results back to a corpus.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. All operators follow these rules:

- Null text is treated as an empty string.
- A document is identified by the composite key of id and text. Rows with a null id, or with an id shared
  by a different text, are therefore ordinary documents. When selecting the smallest id, nulls sort last.
- Rows with the same id and text are duplicates of one document, and each gets that document's result.
- Other columns pass through unchanged, except that an output column replaces one of the same name.
- An empty corpus returns an empty result with the usual schema.

Cross-document operators scan the corpus several times to avoid shuffling its texts.
Pass them a materialised table, not the result of an expensive or non-deterministic computation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.operators.rows import unique_column_name

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on the six ASCII whitespace characters."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def document_key(*extra_columns: Column | str) -> Column:
    """Build a key from the id and a hash of the text plus any extra columns that the result depends on."""
    text_hash = F.xxhash64(text_or_empty(), *extra_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return one (key, text) row per corpus row."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def min_key() -> Column:
    """Return an aggregate expression that selects the key with the smallest id, nulls last."""
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def sample_by_hash(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Return a training sample of the ``limit`` rows with the lowest 64-bit ``row_hash``.

    Rows very unlikely to qualify are filtered out first. Otherwise every task would send ``limit`` rows to a single task.
    """
    fraction = (limit + 8 * limit**0.5 + 32) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def build_sparse_lookup(df: DataFrame, join_key: str = "key") -> SparseLookup:
    """Build a lookup on ``key``, renamed to ``join_key``, whose joins shuffle almost no unmatched documents."""
    return SparseLookup(df.withColumnRenamed("key", join_key), [join_key], salted=False)


def join_results(
    docs: DataFrame,
    results_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    lookup_cls: type[Lookup] = Lookup,
    key: Column | None = None,
) -> DataFrame:
    """Left-join the corpus to ``results_df``, which must have a ``key`` and at most one row per document.

    ``derive_columns``, if given, builds the output columns from a struct of the document's results (null if
    unmatched). Pass ``SparseLookup`` as ``lookup_cls`` if most documents are unmatched, and ``key`` if the results
    are not keyed by the default ``document_key``.
    """
    keyed_df, join_key = _with_key(docs, key)
    result_col = unique_column_name(docs, "_result")
    fields = [name for name in results_df.columns if name != "key"]
    lookup = lookup_cls(
        results_df.select(
            F.col("key").alias(join_key), F.struct(*fields).alias(result_col)
        ),
        [join_key],
        salted=False,
    )
    new_columns = (
        derive_columns(F.col(result_col))
        if derive_columns
        else {name: F.col(result_col)[name] for name in fields}
    )
    return (
        lookup.join(keyed_df, "left")
        .withColumns(dict(new_columns))
        .drop(join_key, result_col)
    )


def exclude_documents(
    docs: DataFrame, excluded_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the corpus rows whose ``key`` is not in ``excluded_df``."""
    keyed_df, join_key = _with_key(docs, key)
    return (
        build_sparse_lookup(excluded_df.select("key"), join_key)
        .join(keyed_df, "left_anti")
        .drop(join_key)
    )


def keep_group_representatives(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Deduplicate the corpus, keeping one row of each group's representative (``keeper``) and no other members.

    ``members_df`` must have a (key, keeper, n_rows) row for every document that shares a group or has duplicate rows.
    """
    is_representative = F.col("key") == F.col("keeper")
    has_duplicate_rows = F.col("n_rows") > 1
    unique_df = exclude_documents(
        docs, members_df.filter(~is_representative | has_duplicate_rows)
    )
    keyed_df, join_key = _with_key(docs)
    duplicate_lookup = build_sparse_lookup(
        members_df.filter(is_representative & has_duplicate_rows).select("key"),
        join_key,
    )
    if not duplicate_lookup.count:
        return unique_df
    return unique_df.union(
        duplicate_lookup.join(keyed_df, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _with_key(docs: DataFrame, key: Column | None = None) -> tuple[DataFrame, str]:
    join_key = unique_column_name(docs, "_key")
    return docs.withColumn(join_key, document_key() if key is None else key), join_key
