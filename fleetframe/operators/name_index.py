"""Candidate generation for wildcard searches, avoiding a comparison against every name.

Joins build an inverted index of each name's *terms*: its prefixes and its n-grams of up to three
characters. A match must contain every term in the search's literal parts, so each search only
needs to be compared with the names in the posting list of its rarest term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import concat_text, or_zero
from fleetframe.operators.joins import skew_join
from fleetframe.operators.sieve import bloom_prefilter
from fleetframe.session import materialize

NGRAM_LENGTH = 3
# In groups with at most this many search terms, every term is tested directly against every name.
MAX_BROADCAST_TERMS = 128

# A term's first character marks whether it is anchored to the start of the name.
_AT_START, _ANYWHERE = "^", "~"


def find_candidate_matches(
    names: DataFrame,
    searches: DataFrame,
    group_keys: Sequence[str],
    name_col: str,
    parts_col: str,
) -> DataFrame:
    """Join each search to the names in its group that contain its rarest term.

    ``parts_col`` lists the literals a match must contain; the first is a prefix and may be empty.
    There are no false negatives or duplicate pairs, but the caller must filter out false positives.
    Only a search with no literal characters is joined to its whole group. Searches must be distinct.
    """
    term_keys = [*group_keys, "_term"]
    search_terms = materialize(
        searches.withColumn("_term", F.explode(_search_terms(F.col(parts_col))))
    )
    # Materialize the postings because they are read twice: to find the rarest terms and to join on them.
    postings = materialize(
        _build_postings(
            names, search_terms.select(term_keys).distinct(), group_keys, name_col
        )
    )

    term_counts = skew_join(
        search_terms,
        postings.groupBy(term_keys).agg(F.count("*").alias("_n")),
        term_keys,
        "left",
    )
    rarest_term = F.min(F.struct(or_zero("_n"), "_term"))["_term"].alias("_term")
    return skew_join(
        postings, term_counts.groupBy(searches.columns).agg(rarest_term), term_keys
    ).drop("_term")


def _search_terms(parts: Column) -> Column:
    def build_ngrams(part: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.greatest(F.length(part) - NGRAM_LENGTH + 1, F.lit(1))
        )
        return F.transform(
            positions,
            lambda pos: concat_text(_ANYWHERE, F.substring(part, pos, NGRAM_LENGTH)),
        )

    unanchored_parts = F.array_remove(F.slice(parts, 2, F.size(parts)), "")
    prefix_term = concat_text(_AT_START, parts[0])
    return F.array_distinct(
        F.array_append(
            F.flatten(F.transform(unanchored_parts, build_ngrams)), prefix_term
        )
    )


def _build_postings(
    names: DataFrame, terms: DataFrame, group_keys: Sequence[str], name_col: str
) -> DataFrame:
    """Return one posting per name and search term that it contains.

    In groups with few terms, the term list is joined to each name. Otherwise, names are split into
    substrings of the term lengths used in their group, so prefix-only groups generate no n-grams.
    """
    term_keys = [*group_keys, "_term"]
    has_many_terms = F.col("_n") > MAX_BROADCAST_TERMS
    terms_with_counts = skew_join(
        terms,
        terms.groupBy(*group_keys).agg(F.count("*").alias("_n")),
        group_keys,
        "left",
    )
    term_shape = F.expr("struct(left(_term, 1) AS _kind, length(_term) - 1 AS _length)")
    terms_by_group = materialize(
        terms_with_counts.groupBy(*group_keys).agg(
            F.collect_list(F.when(~has_many_terms, F.col("_term"))).alias("_terms"),
            F.collect_set(F.when(has_many_terms, term_shape)).alias("_shapes"),
        )
    )
    names_with_terms = skew_join(names, terms_by_group, group_keys, "left")

    term_text = F.substr("_term", F.lit(2))
    prefix_match = F.when(
        F.col("_term").startswith(_AT_START), F.startswith(name_col, term_text)
    )
    name_term_pairs = names_with_terms.select(
        *names.columns, F.explode("_terms").alias("_term")
    )
    postings = name_term_pairs.where(
        prefix_match.otherwise(F.contains(name_col, term_text))
    )
    large_groups = terms_by_group.where(F.size("_shapes") > 0).select(*group_keys)
    if large_groups.isEmpty():
        return postings

    kind = F.col("_kind")
    length = F.col("_length")
    pos = F.col("_at")
    last_pos = F.when(kind == _AT_START, 1).otherwise(F.length(name_col) - length + 1)
    substrings = (
        names_with_terms.select(*names.columns, F.inline("_shapes"))
        .where(length <= F.length(name_col))
        .withColumn("_at", F.explode(F.sequence(F.lit(1), last_pos)))
        .withColumn("_term", F.concat(kind, F.substr(name_col, pos, length)))
    )
    # Take the text from the terms side so the position check only runs on the few matched substrings.
    term_texts = skew_join(terms, large_groups, group_keys, "left_semi").withColumn(
        "_text", term_text
    )
    matches = skew_join(
        bloom_prefilter(substrings, term_texts, term_keys), term_texts, term_keys
    )
    first_occurrences = matches.where(F.position("_text", name_col) == pos)
    return postings.union(first_occurrences.select(postings.columns))
