"""Event taxonomy: categories guessed from event names, detection of unmapped
names, and user edits to the stored mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["conversion", "checkout", "purchase_intent", "discovery", "engagement", "authentication", "support", "exit"]

# Categories whose events take part in funnels.
FUNNEL_CATEGORIES = ["discovery", "engagement", "purchase_intent", "conversion"]

AUTO_MAP_CONFIDENCE = 0.7


def _words(name: str) -> Column:
    """The distinct words of a name, split at capitals and at all but letters and digits, in lower case."""
    spaced = F.lower(F.regexp_replace(name, r"(\p{Ll})(\p{Lu})", "$1 $2"))
    return F.array_distinct(F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def category_words(mappings: DataFrame) -> DataFrame:
    """(word, word_category, share): what the words of categorised names speak for.

    ``share`` is the part of a word's mappings that are in its commonest
    category; on ties the first in alphabetical order wins. Mappings to
    ``unknown`` and to text that is no category teach nothing.
    """
    seen = (mappings.where(F.col("category").isin(CATEGORIES)).select("category", F.explode(_words("event_name")).alias("word"))
            .groupBy("word", "category").agg(F.count("*").alias("n")))
    return seen.groupBy("word").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("word_category"),
        (F.max("n") / F.sum("n")).alias("share"))


def categorize_events(names: DataFrame, mappings: DataFrame) -> DataFrame:
    """The category that the words of each distinct (project_id, event_name) speak for, as learned from ``mappings``.

    Each word counts by its length and by how clearly it speaks for one
    category; words never seen in a mapping speak for none. ``confidence`` is
    the category's share of that weight. Names without a known word, null
    ones too, are ``unknown`` with confidence 0.
    """
    distinct = names.select("event_name").distinct()
    words = distinct.select("event_name", F.explode(_words("event_name")).alias("word"))
    weight = F.length("word") * F.coalesce("share", F.lit(1.0))
    votes = words.join(category_words(mappings), "word", "left").groupBy("event_name", "word_category").agg(
        F.sum(weight * F.coalesce("share", F.lit(1.0))).alias("speaks"), F.sum(weight).alias("weight"))
    best = votes.groupBy("event_name").agg(
        F.max(F.when(F.col("word_category").isNotNull(), F.struct("speaks", "word_category"))).alias("best"),
        F.sum("weight").alias("weight")).where("best IS NOT NULL")
    return names.select("project_id", "event_name").distinct().join(best, "event_name", "left").select(
        "project_id", "event_name", F.coalesce("best.word_category", F.lit("unknown")).alias("category"),
        F.coalesce(F.round(F.col("best.speaks") / F.col("weight"), 2), F.lit(0.0)).alias("confidence"))


def detect_mappings(events: DataFrame, mappings: DataFrame) -> DataFrame:
    """New taxonomy rows for event names without a mapping.

    Confidence >= 0.7 stores the suggested category as auto-detected, with
    funnel use for funnel categories; otherwise the row is stored as
    ``unknown`` with status ``new``.
    """
    names = events.select("project_id", "event_name").distinct()
    unmapped = names.join(mappings.select("project_id", "event_name"),
                          ["project_id", "event_name"], "left_anti")
    scored = categorize_events(unmapped, mappings)
    confident = F.col("confidence") >= AUTO_MAP_CONFIDENCE
    return scored.select(
        "project_id", "event_name", F.col("category").alias("suggested_category"), "confidence",
        F.when(confident, "auto_mapped").otherwise("new").alias("status"),
        F.when(confident, F.col("category")).otherwise("unknown").alias("category"),
        (confident & F.col("category").isin(FUNNEL_CATEGORIES)).alias("used_in_funnel"),
        confident.alias("is_auto_detected"))


def with_guesses(mappings: DataFrame, detected: DataFrame) -> DataFrame:
    """The stored mappings and the confident guesses among ``detected``, as new auto-detected ones."""
    guesses = detected.where("is_auto_detected").select(
        "project_id", "event_name", "category", "used_in_funnel", "is_auto_detected",
        F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    return mappings.unionByName(guesses, allowMissingColumns=True)


def refreshed_taxonomy(events: DataFrame, mappings: DataFrame, edits: DataFrame) -> DataFrame:
    """Every mapped or logged (project_id, event_name) with its category, after guesses and user edits.

    ``origin`` tells stored mappings from detected names, ``edited`` whether
    an edit applied. Names that no confident guess covers are ``unknown``.
    """
    stored = mappings.select("project_id", "event_name", "category", "used_in_funnel", "is_auto_detected",
                             F.lit("stored").alias("origin"))
    detected = detect_mappings(events, mappings).select(
        "project_id", "event_name", "category", "used_in_funnel", "is_auto_detected", F.lit("detected").alias("origin"))
    everything = stored.unionByName(detected)
    edited = apply_mapping_edits(everything, edits)
    return edited.join(everything.select("project_id", "event_name", "origin"), ["project_id", "event_name"]).select(
        "project_id", "event_name", "category", "used_in_funnel", "is_auto_detected", "origin", "edited")


def apply_mapping_edits(mappings: DataFrame, edits: DataFrame) -> DataFrame:
    """Applies user edits per (project_id, event_name) in (edited_at, edit_id)
    order. Edits without a category change nothing; the last applied edit
    sets the category, clears the auto flag and sets funnel use (explicit, or
    whether the category is a funnel category)."""
    valid = edits.where(F.col("category").isNotNull() & (F.col("category") != ""))
    last = valid.groupBy("project_id", "event_name").agg(
        F.max_by(F.struct("category", "used_in_funnel"), F.struct("edited_at", "edit_id")).alias("e"))
    joined = mappings.join(last, ["project_id", "event_name"], "left")
    edited = F.col("e").isNotNull()
    funnel = F.coalesce(F.col("e.used_in_funnel"), F.col("e.category").isin(FUNNEL_CATEGORIES))
    return joined.select(
        "project_id", "event_name",
        F.when(edited, F.col("e.category")).otherwise(F.col("category")).alias("category"),
        F.when(edited, funnel).otherwise(F.col("used_in_funnel")).alias("used_in_funnel"),
        F.when(edited, F.lit(False)).otherwise(F.col("is_auto_detected")).alias("is_auto_detected"),
        edited.alias("edited"))
