"""Boilerplate line removal by template mining with a fixed-depth log-parsing tree (He et al., 2017).

Tokens containing a digit are masked as wildcards, then each line is routed to a leaf by its token count and leading
tokens. The fields shared by a subset of a leaf's lines form a template for those lines, and their other fields
are variable. A line is dropped if any of its templates recurs, so the result is independent of line order,
and adding documents never restores a dropped line. Field frequencies identify most templates, and clustering
finds the rest, using only DataFrame functions.

Lines with the same tokens form one variant (the ``wording`` column), which is parsed once. Lines are shuffled as
hashes, except for one sample of each variant in a recurring leaf and the texts that have lines removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.arrays import index_range, let
from lanewise.llm.corpus import (
    select_keyed_texts,
    text_or_empty,
    join_results,
    split_words,
)
from lanewise.operators.lookup import SparseLookup
from lanewise.session import checkpoint

WILDCARD = "<*>"

# Approximate number of variants per sorted block of a leaf. Affects how early a template is found, never whether it is.
_VARIANTS_PER_BLOCK = 128


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. A line is dropped if any of its templates appears in ``min_documents`` distinct texts.

    Lines with the same token count and first ``depth`` tokens share a leaf. Every token is a field, regardless of
    line length. A line with variable fields has a template only if at least ``min_constant_fields``, and at least a
    ``similarity`` fraction of its fields, are constant. For near-duplicate lines, the template search can take
    time exponential in ``min_documents``.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.6
    min_constant_fields: int = 4


DEFAULT_TREE = TemplateTree()


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``kept_text`` to the corpus.

    Text is split on line feeds. Every occurrence of a recurring template is dropped, so no tie-breaking is
    needed. Blank and wildcard-only lines are kept. Null and empty texts have one empty line.
    Identical texts, including duplicate rows, count once, so a reprinted article is not treated as boilerplate;
    ids are ignored. Long texts and lines are parsed in full. Output columns replace existing columns of the same
    name, and an empty corpus returns no rows.
    """
    lines = F.split(text_or_empty(), "\n")

    def derive_columns(result: Column) -> dict[str, Column]:
        def join_remaining_lines(all_lines: Column) -> Column:
            line_nos = F.array_except(
                index_range(F.size(all_lines)), result["line_nos"]
            )
            return F.array_join(
                F.transform(line_nos, lambda line_no: all_lines[line_no]), "\n"
            )

        return {
            "n_lines": F.size(lines).cast("long"),
            "dropped_lines": F.coalesce(result["line_nos"], F.array()),
            "kept_text": F.when(result.isNull(), text_or_empty()).otherwise(
                let(lines, join_remaining_lines)
            ),
        }

    dropped_df = (
        find_template_lines(docs, tree)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    )
    return join_results(docs, dropped_df, derive_columns, SparseLookup)


def find_template_lines(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Return (key, line_no, template) for every line with a recurring template; ``template`` is the hash of one match."""
    lines_df = select_keyed_texts(docs).select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized_df = lines_df.filter(F.col("line").rlike(r"\S")).withColumn(
        "tokens", _tokenize_line(F.col("line"))
    )
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.depth)).alias("leaf")
    hashed_df = checkpoint(
        tokenized_df.select(
            "key", "line_no", leaf, F.xxhash64("tokens").alias("wording")
        )
    )
    # Prune leaves that appear in too few texts, since none of their fields can recur.
    leaf_lookup = _build_recurring_lookup(
        hashed_df.select("leaf", "key.text_hash"), "leaf", tree
    )
    candidates_df = checkpoint(leaf_lookup.join(hashed_df, "left_semi"))
    templates_df = _mine_templates(
        _build_line_variants(candidates_df, lines_df, tree), tree
    )
    return (
        SparseLookup(templates_df, ["wording"])
        .join(candidates_df)
        .select("key", "line_no", "template")
    )


def _tokenize_line(line: Column) -> Column:
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD)
    return split_words(F.when(line.rlike("[0-9]"), masked).otherwise(line))


def _build_line_variants(
    candidates_df: DataFrame, lines_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return (wording, texts, cells) per candidate variant; a cell is a hash of a field's leaf, position and value.

    ``texts`` holds at most ``min_documents`` text hashes, which is enough for all the variant's cells to be recurring.
    """
    sample = F.min(F.struct("key", "line_no")).alias("sample")
    per_text_df = candidates_df.groupBy(
        "leaf", "wording", F.col("key.text_hash").alias("text_hash")
    ).agg(sample)
    row_number = F.row_number().over(
        Window.partitionBy("leaf", "wording").orderBy("text_hash")
    )
    capped_df = per_text_df.withColumn("number", row_number).filter(
        F.col("number") <= tree.min_documents
    )
    text_hashes = F.collect_list("text_hash").alias("texts")
    samples_df = capped_df.groupBy("leaf", "wording").agg(
        text_hashes, F.min("sample").alias("sample")
    )
    sample_lookup = SparseLookup(
        samples_df.select("sample.*", "leaf", "wording", "texts"),
        ["key", "line_no"],
        salted=False,
    )

    def hash_field(token: Column, position: Column) -> Column:
        return F.when(token != WILDCARD, F.xxhash64("leaf", position, token))

    cells = F.array_compact(
        F.transform(_tokenize_line(F.col("line")), hash_field)
    ).alias("cells")
    return checkpoint(
        sample_lookup.join(lines_df)
        .dropDuplicates(["key", "line_no"])
        .select("wording", "texts", cells)
    )


def _mine_templates(variants_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (wording, template) for the variants with a recurring template.

    Frequency counting and then neighbour merging match most variants cheaply. The rest fall back to exhaustive search.
    """
    ranked_df = checkpoint(_rank_cells_by_frequency(variants_df, tree))
    frequency_matches_df = ranked_df.join(
        _match_by_frequency(ranked_df, tree), "wording", "left"
    )
    matches_df = checkpoint(_match_by_neighbours(frequency_matches_df, tree))
    is_unmatched = F.col("template").isNull()
    unmatched_lookup = SparseLookup(
        matches_df.filter(is_unmatched).select("wording"), ["wording"], salted=False
    )
    return matches_df.filter(~is_unmatched).union(
        _match_by_search(unmatched_lookup.join(ranked_df, "left_semi"), ranked_df, tree)
    )


def _rank_cells_by_frequency(variants_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep each variant's recurring ``cells``, most frequent first, and drop variants with fewer than ``needed``.

    ``spreads`` holds the number of variants that contain each cell.
    """
    n_fields = F.size("cells")
    min_shared = F.greatest(
        F.lit(max(tree.min_constant_fields, 1)), F.ceil(tree.similarity * n_fields)
    )
    with_threshold_df = variants_df.withColumn(
        "needed", F.least(n_fields, min_shared).cast("int")
    )
    cells_df = with_threshold_df.select(
        "wording", "texts", "needed", F.explode("cells").alias("cell")
    )
    occurrences_df = cells_df.select(
        "cell", F.posexplode("texts").alias("number", "text_hash")
    )
    n_variants = F.count_if(F.col("number") == 0).alias("spread")
    counts_df = occurrences_df.groupBy("cell").agg(
        n_variants, F.count_distinct("text_hash").alias("n_texts")
    )
    recurring_lookup = SparseLookup(
        counts_df.filter(F.col("n_texts") >= tree.min_documents).drop("n_texts"),
        ["cell"],
    )
    ranking = F.sort_array(F.collect_list(F.struct("spread", "cell")), asc=False).alias(
        "ranking"
    )
    ranked_df = (
        recurring_lookup.join(cells_df)
        .groupBy("wording", "texts", "needed")
        .agg(ranking)
    )
    array_columns = {"cells": F.col("ranking.cell"), "spreads": F.col("ranking.spread")}
    return (
        ranked_df.filter(F.size("ranking") >= F.col("needed"))
        .withColumns(array_columns)
        .drop("ranking")
    )


def _match_by_frequency(ranked_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (wording, template) for variants that match a recurring template by dropping their least frequent cells."""

    def is_frequency_boundary(size: Column) -> Column:
        return ~F.get("spreads", size - 1).eqNullSafe(F.get("spreads", size))

    prefix_sizes = F.filter(
        F.sequence("needed", F.size("cells")), is_frequency_boundary
    )
    templates = F.transform(
        prefix_sizes, lambda size: F.xxhash64(F.slice("cells", 1, size))
    )
    candidates_df = ranked_df.select(
        "wording", "texts", F.explode(templates).alias("template")
    )
    recurring_lookup = _build_recurring_lookup(
        candidates_df.select("template", F.explode("texts").alias("text_hash")),
        "template",
        tree,
    )
    return (
        recurring_lookup.join(candidates_df.drop("texts"), "left_semi")
        .groupBy("wording")
        .agg(F.min("template").alias("template"))
    )


def _match_by_neighbours(variants_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (wording, template or null) after merging unmatched variants with their neighbours in sort order."""
    block = F.pmod("wording", F.ceil(F.col("spreads")[0] / _VARIANTS_PER_BLOCK))
    block_window = Window.partitionBy(F.col("cells")[0], block).orderBy(
        "cells", "wording"
    )
    neighbour_window = block_window.rowsBetween(
        -2 * tree.min_documents, 2 * tree.min_documents
    )
    neighbours_df = variants_df.withColumn(
        "others",
        F.collect_list(F.struct("cells", "needed", "texts")).over(neighbour_window),
    )
    merged_template = _merge_greedy(F.transform("others", _variant_difference), tree)
    return neighbours_df.select(
        "wording", F.coalesce("template", merged_template).alias("template")
    )


def _match_by_search(
    unmatched_df: DataFrame, ranked_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return (wording, template) for each unmatched variant that shares a recurring template with any other variants."""
    # Every template of a variant includes a cell beyond its first ``needed - 1``, so only those cells are joined on.
    rare_cells_df = unmatched_df.select(
        "wording", F.explode(F.slice("cells", "needed", F.size("cells"))).alias("cell")
    )
    others_df = ranked_df.select(
        F.col("wording").alias("other_wording"),
        F.struct("cells", "needed", "texts").alias("other"),
    )
    candidates_df = SparseLookup(rare_cells_df, ["cell"]).join(
        others_df.select("other_wording", F.explode("other.cells").alias("cell"))
    )
    pairs_df = (
        candidates_df.select("wording", "other_wording")
        .distinct()
        .join(others_df, "other_wording")
        .join(unmatched_df, "wording")
    )
    similar_df = pairs_df.withColumn(
        "difference", _variant_difference(F.col("other"))
    ).filter(_is_similar(F.col("difference")))
    grouped_df = (
        similar_df.groupBy("wording")
        .agg(F.collect_set("difference").alias("differences"))
        .join(unmatched_df, "wording")
    )
    template = F.coalesce(
        _merge_greedy(F.col("differences"), tree),
        _merge_exhaustive(F.col("differences"), tree),
    )
    return checkpoint(grouped_df.select("wording", template.alias("template"))).dropna()


def _singleton_cluster() -> Column:
    """Start a cluster from the row's variant: unshared cells (``lost``), minimum shared count (``needed``) and ``texts``."""
    return F.struct(F.array().cast("array<bigint>").alias("lost"), "needed", "texts")


def _variant_difference(other: Column) -> Column:
    """Return the row's cells that are missing from ``other``, along with that variant's threshold and text hashes."""
    missing_cells = F.array_except("cells", other["cells"])
    return F.struct(
        missing_cells.alias("lost"),
        other["needed"].alias("needed"),
        other["texts"].alias("texts"),
    )


def _extend_cluster(cluster: Column, difference: Column) -> Column:
    """Add a variant to the cluster, or return null if it adds no new text or leaves too few constant cells."""
    merged = F.struct(
        F.array_union(cluster["lost"], difference["lost"]).alias("lost"),
        F.greatest(cluster["needed"], difference["needed"]).alias("needed"),
        F.array_union(cluster["texts"], difference["texts"]).alias("texts"),
    )
    return let(
        merged,
        lambda new: F.when(
            _is_similar(new) & (F.size(new["texts"]) > F.size(cluster["texts"])), new
        ),
    )


def _is_similar(cluster: Column) -> Column:
    return F.size("cells") - F.size(cluster["lost"]) >= cluster["needed"]


def _sort_by_distance(differences: Column) -> Column:
    with_distance = F.transform(
        differences,
        lambda x: F.struct(F.size(x["lost"]).alias("size"), x.alias("difference")),
    )
    return F.sort_array(with_distance)["difference"]


def _hash_template(cluster: Column, tree: TemplateTree) -> Column:
    """Hash the cells shared by a cluster's variants, or return null if they appear in too few texts."""
    return F.when(
        _is_recurring(cluster, tree),
        F.xxhash64(F.array_except("cells", cluster["lost"])),
    )


def _is_recurring(cluster: Column, tree: TemplateTree) -> Column:
    return F.size(cluster["texts"]) >= tree.min_documents


def _merge_greedy(differences: Column, tree: TemplateTree) -> Column:
    """Greedily merge similar variants into the row's cluster and return its recurring template hash, or null."""

    def merge_step(cluster: Column, difference: Column) -> Column:
        return F.coalesce(
            F.when(~_is_recurring(cluster, tree), _extend_cluster(cluster, difference)),
            cluster,
        )

    return F.aggregate(
        _sort_by_distance(differences),
        _singleton_cluster(),
        merge_step,
        lambda cluster: _hash_template(cluster, tree),
    )


def _merge_exhaustive(differences: Column, tree: TemplateTree) -> Column:
    """Try the row's variant with every subset of the others and return the first recurring template hash, or null."""

    def merge_step(clusters: Column, difference: Column) -> Column:
        def select_clusters(extended: Column) -> Column:
            recurring = F.filter(extended, lambda cluster: _is_recurring(cluster, tree))
            return F.when(F.size(recurring) > 0, recurring).otherwise(
                F.concat(clusters, extended)
            )

        extended = F.array_compact(
            F.transform(clusters, lambda cluster: _extend_cluster(cluster, difference))
        )
        return F.when(_is_recurring(clusters[0], tree), clusters).otherwise(
            let(extended, select_clusters)
        )

    initial = F.array(_singleton_cluster())
    return F.aggregate(
        _sort_by_distance(differences),
        initial,
        merge_step,
        lambda clusters: _hash_template(clusters[0], tree),
    )


def _build_recurring_lookup(
    occurrences_df: DataFrame, column: str, tree: TemplateTree
) -> SparseLookup:
    """Build a lookup of the values in ``column`` that have at least ``min_documents`` distinct ``text_hash`` values."""
    counts_df = occurrences_df.distinct().groupBy(column).count()
    return SparseLookup(
        counts_df.filter(F.col("count") >= tree.min_documents).select(column), [column]
    )
