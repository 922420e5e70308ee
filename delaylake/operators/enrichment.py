"""Enrichment of port notices with a delay category, summary and extracted delay reason."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import let
from delaylake.functions.text import sentences, tokenize_words
from delaylake.operators.frames import all_not_null, collect_if_small, max_row_per_key
from delaylake.operators.joins import lookup_join
from delaylake.operators.versions import VersionedCallable
from delaylake.schemas import DELAY_CATEGORIES

# Adds delay_category, notice_summary and extracted_delay_reason to notices. Every enrichment job
# accepts an enricher, so a custom text model, such as a pandas UDF, can replace keyword matching.
Enricher = Callable[[DataFrame], DataFrame]

KEYWORD_TERMS = "cue terms"

# Common English keywords for each delay category, used when the lake has no custom lexicon.
DEFAULT_TERMS = {
    "weather": (
        "weather",
        "storm",
        "fog",
        "gale",
        "wind",
        "swell",
        "waves",
        "ice",
        "lightning",
    ),
    "congestion": (
        "congestion",
        "congested",
        "queue",
        "backlog",
        "capacity",
        "occupied",
    ),
    "inspection": ("inspection", "inspectors", "audit", "detained", "deficiencies"),
    "mechanical": ("mechanical", "breakdown", "fault", "failure", "repair", "repairs"),
    "customs": ("customs", "clearance", "tariff", "import", "declaration"),
    "strike": ("strike", "walkout", "picket", "union", "stoppage"),
}

# Maximum number of keywords to inline in the query plan. A larger lexicon is joined instead.
MAX_INLINE_TERMS = 1_000

# Sort columns that determine the most recent notice.
RECENCY_ORDER = ("issued_at", "loaded_at", "doc_id", "doc_text")

# Matches words that describe an incident's operational impact on vessels.
_IMPACT_PATTERN = r"(?i)\b(?:delay|wait|suspend|clos|resum|hours?\b|days?\b)"


def cue_term_enricher(
    terms: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
) -> Enricher:
    """Build a keyword-matching enricher from rows of ``term`` and ``category``.

    It selects the category with the most matches, and the sentence with the most matches for that
    category as the reason. The summary is the two highest-scoring sentences, in their original order.
    """
    lexicon = (
        terms.where(F.col("category").isin(*DELAY_CATEGORIES) & all_not_null("term"))
        .groupBy("term")
        .agg(F.collect_set("category").alias("categories"))
    )
    entries = collect_if_small(lexicon, max_inline_terms)
    if entries is None:
        return VersionedCallable(
            KEYWORD_TERMS, lambda notices: _enrich_by_join(notices, lexicon)
        )

    categories_by_term = dict(
        zip(entries["term"].to_pylist(), entries["categories"].to_pylist(), strict=True)
    )
    inline_lexicon = F.from_json(
        F.lit(json.dumps(categories_by_term)), "map<string, array<string>>"
    )
    # Spark map lookups are linear scans, so check isin first, which becomes a hash lookup.
    enrichment = _enrich_text(
        F.col("doc_text"),
        lambda word: F.when(word.isin(*categories_by_term), inline_lexicon[word]),
    )
    return VersionedCallable(
        KEYWORD_TERMS,
        lambda df: df.withColumn("reading", enrichment).select(
            *df.columns, "reading.*"
        ),
    )


def get_failed_notices(enriched: DataFrame) -> DataFrame | None:
    """Return notices with an ``error``, or None if the enricher cannot fail and so omits that column."""
    return (
        enriched.where(all_not_null("error")) if "error" in enriched.columns else None
    )


def get_latest_notices(enriched: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest notice for each port."""
    required_columns = dict.fromkeys(["port_code", *RECENCY_ORDER, *columns])
    candidates = enriched.where(all_not_null("port_code")).select(*required_columns)
    return max_row_per_key(candidates, ["port_code"], RECENCY_ORDER).select(
        "port_code", *columns
    )


def leading_category(cues: Column) -> Column:
    """Return the most frequent category in the ``cues`` array, or null if it is empty.

    Ties are broken by the order of ``DELAY_CATEGORIES``.
    """
    category_scores = F.transform(
        F.lit(list(DELAY_CATEGORIES)),
        lambda category, index: F.struct(
            _count_keyword_matches(cues, category), -index, category.alias("category")
        ),
    )
    return F.when(F.size(cues) > 0, F.array_max(category_scores)["category"])


def _enrich_by_join(notices: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Enrich notices by joining each distinct text to the lexicon entries for the terms it contains."""
    keyed = notices.withColumn("text_key", F.sha2("doc_text", 256))
    matched_terms = (
        keyed.select(
            "text_key", F.explode(tokenize_words(F.col("doc_text"))).alias("term")
        )
        .distinct()
        .transform(lookup_join, lexicon, "term", "inner")
        .groupBy("text_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "categories"))).alias(
                "lexicon"
            )
        )
    )
    return (
        lookup_join(keyed, matched_terms, "text_key")
        .withColumn(
            "reading",
            _enrich_text(F.col("doc_text"), lambda word: F.col("lexicon")[word]),
        )
        .select(*notices.columns, "reading.*")
    )


def _enrich_text(text: Column, lookup_categories: Callable[[Column], Column]) -> Column:
    """Return a struct of the three enrichment fields for ``text``.

    ``lookup_categories`` maps a word to its categories, or to null if it is not a keyword.
    """

    def annotate_sentence(sentence: Column, position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            sentence.alias("text"),
            F.flatten(
                F.array_compact(
                    F.transform(tokenize_words(sentence), lookup_categories)
                )
            ).alias("cues"),
            F.regexp_count(sentence, F.lit(_IMPACT_PATTERN)).alias("impacts"),
        )

    def build_fields(annotated_sentences: Column, category: Column) -> Column:
        reason = _select_best_sentence(
            annotated_sentences,
            lambda sentence: _count_keyword_matches(sentence["cues"], category),
        )
        return F.struct(
            category.alias("delay_category"),
            _summarize(annotated_sentences).alias("notice_summary"),
            F.when(category.isNotNull(), reason["text"]).alias(
                "extracted_delay_reason"
            ),
        )

    def enrich_sentences(annotated_sentences: Column) -> Column:
        category = let(F.flatten(annotated_sentences["cues"]), leading_category)
        return let(
            category,
            lambda top_category: build_fields(annotated_sentences, top_category),
        )

    return let(F.transform(sentences(text), annotate_sentence), enrich_sentences)


def _count_keyword_matches(cues: Column, category: Column) -> Column:
    return F.size(F.filter(cues, lambda matched_category: matched_category == category))


def _select_best_sentence(
    annotated_sentences: Column, score_fn: Callable[[Column], Column]
) -> Column:
    """Return the highest-scoring sentence (the earliest on a tie), or null if there are none."""
    scored = F.transform(
        annotated_sentences,
        lambda sentence: F.struct(
            score_fn(sentence), -sentence["position"], sentence.alias("part")
        ),
    )
    return F.array_max(scored)["part"]


def _summarize(annotated_sentences: Column) -> Column:
    def score_sentence(sentence: Column) -> Column:
        return 2 * F.size(sentence["cues"]) + sentence["impacts"]

    def build_summary(best: Column) -> Column:
        remaining = F.filter(
            annotated_sentences, lambda sentence: sentence["text"] != best["text"]
        )
        top_two = F.sort_array(
            F.array(best, _select_best_sentence(remaining, score_sentence))
        )
        return F.when(best.isNotNull(), F.array_join(top_two["text"], " "))

    return let(
        _select_best_sentence(annotated_sentences, score_sentence), build_summary
    )
