"""Detect licence notices by sentence matching, using only Spark SQL and no shuffle.

Each text is split into sentences. Candidate legal sentences are normalised and mapped to the ids of
known licence sentences. The sequence of ids is then matched against ordered rules (German, Manabe
and Inoue, "A sentence-matching method for automatic license identification", 2010).
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm import license_rules as known
from tickwright.llm.frames import utf8
from tickwright.llm.license_rules import LicenseRule

UNKNOWN = "unknown"

# Notices are often line-wrapped inside comments, so a line break alone does not end a sentence.
_FORMATTING_REPLACEMENTS = (
    (r"(?m)^[ \t]*+(?:[#*;%!]++|//++|/\*++|--++|<!--)", ""),
    (
        r"(?m)^[ \t]*+((?:spdx-license-identifier:|licen[sc]e:|copyright [(©\d]|©).*+)",
        "\n$1\n",
    ),
)
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\d]+"
_NORMALIZATION_REPLACEMENTS = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<=\d)\.0\b", ""),
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    (r"(?:\bv ?|(?<=gpl)v?)(?=\d)", " version "),
    ("  +", " "),
)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(lambda acc, pair: F.regexp_replace(acc, *pair), replacements, text)


def _contains_any_phrase(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any phrase, allowing any separators between its words."""

    def contains_phrase(phrase: str) -> Column:
        words = phrase.split()
        has_longest_word = text.contains(max(words, key=len))
        return (
            has_longest_word & text.rlike(_WORD_SEPARATOR_PATTERN.join(words))
            if len(words) > 1
            else has_longest_word
        )

    return reduce(operator.or_, map(contains_phrase, phrases))


def _may_be_legal(text: Column) -> Column:
    """Prefilter lower-cased texts or sentences for speed, accepting all that could get an id."""
    may_grant = _contains_any_phrase(text, known.GRANT_WORDS) & _contains_any_phrase(
        text, known.NAME_WORDS
    )
    return _contains_any_phrase(text, known.KEYWORDS) | may_grant


def _with_normalized_text(sentence: Column) -> Column:
    normalized = F.trim(_apply_replacements(sentence, _NORMALIZATION_REPLACEMENTS))
    return F.struct(sentence.alias("written"), normalized.alias("normal"))


def _has_keyword(sentence: Column) -> Column:
    has_wrapped_keyword = sentence.rlike(
        rf"\b({'|'.join(known.KEYWORDS)})\b".replace(" ", r"[\s\h]+")
    )
    return (
        reduce(operator.or_, map(sentence.contains, known.KEYWORDS))
        | has_wrapped_keyword
    )


def _first_match(sentence: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    return F.coalesce(
        *(F.when(sentence.rlike(pattern), name) for name, pattern in patterns)
    )


def _classify_sentence(forms: Column) -> Column:
    """Return a known clause id, falling back to the granted licence ids, then to ``unknown``.

    Non-legal sentences get no id: ``unknown`` requires a keyword, and a denial requires a keyword
    or a licence name.
    """
    sentence = forms["normal"]
    has_keyword = _has_keyword(forms["written"])
    has_license_name = sentence.rlike(
        "|".join(name.pattern for family in known.FAMILIES for name in family)
    )
    denial_id = F.when(
        sentence.rlike(known.DENIAL_PATTERN) & (has_keyword | has_license_name),
        "denial",
    )
    clause_id = F.coalesce(denial_id, _first_match(sentence, known.CLAUSES.items()))
    family_patterns = (
        ((name.license, name.pattern) for name in family) for family in known.FAMILIES
    )
    granted_ids = F.array(
        *(_first_match(sentence, patterns) for patterns in family_patterns)
    )
    candidates = F.array(
        F.array(clause_id),
        F.when(sentence.rlike(known.GRANT_PATTERN), granted_ids),
        F.array(F.when(has_keyword, UNKNOWN)),
    )
    matches = F.filter(
        F.transform(candidates, lambda ids: F.array_compact(ids)), _is_non_empty
    )
    return F.flatten(F.slice(matches, 1, 1))


def _is_non_empty(values: Column) -> Column:
    return F.array_size(values) > 0


def sentence_ids(text: Column) -> Column:
    """Return the ids of sentences in ``text`` that match a pattern or have a keyword, in order."""

    def extract_candidate_sentences(lowercase_text: Column) -> Column:
        candidates = F.filter(
            F.split(
                _apply_replacements(lowercase_text, _FORMATTING_REPLACEMENTS),
                _SENTENCE_END_PATTERN,
            ),
            _may_be_legal,
        )
        return F.transform(candidates, _with_normalized_text)

    # Wrap the text in an array so it is lower-cased once and split only if it passes the prefilter.
    candidate_texts = F.filter(F.array(F.lower(text)), _may_be_legal)
    return F.flatten(
        F.transform(
            F.flatten(F.transform(candidate_texts, extract_candidate_sentences)),
            _classify_sentence,
        )
    )


def matching_licenses(
    ids: Column, rules: Sequence[LicenseRule] = known.RULES
) -> Column:
    """Return the licences whose rules match a sequence of sentence ids, sorted alphabetically."""

    def build_pattern(rule: LicenseRule) -> str:
        return "".join(f"<{sentence}>" for sentence in rule.sentences)

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = F.struct(
            F.replace(state["rest"], rule[1], F.lit("|")).alias("rest"),
            F.array_append(state["found"], rule[0]).alias("found"),
        )
        return F.when(state["rest"].contains(rule[1]), next_state).otherwise(state)

    def finalize_matches(state: Column) -> Column:
        use_fallback = ~_is_non_empty(state["found"]) & state["rest"].contains(
            build_pattern(known.FALLBACK_RULE)
        )
        licenses = F.when(use_fallback, F.lit([known.FALLBACK_RULE.license])).otherwise(
            state["found"]
        )
        return F.sort_array(F.array_distinct(licenses))

    empty_array = F.array().cast("array<string>")
    id_sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    initial_state = F.struct(id_sequence.alias("rest"), empty_array.alias("found"))
    rule_table = F.lit([[rule.license, build_pattern(rule)] for rule in rules])
    return F.when(
        _is_non_empty(ids),
        F.aggregate(rule_table, initial_state, apply_rule, finalize_matches),
    ).otherwise(empty_array)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = known.RULES
) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``category`` columns to ``docs``.

    The category is that of the most restrictive licence. It is ``unknown`` if there are legal
    sentences but no rule matches, and ``none`` if there are no legal sentences, as in a null or
    empty text. Rows are scanned independently, and a repeated notice counts once.
    """
    ids = F.col("sentence_ids")
    licenses = F.col("licenses")
    licenses_by_category = (
        (
            category,
            [
                rule.license
                for rule in (*rules, known.FALLBACK_RULE)
                if rule.category == category
            ],
        )
        for category in known.CATEGORIES
    )
    strictest_category = F.coalesce(
        *(
            F.when(F.arrays_overlap(licenses, F.lit(license_ids)), category)
            for category, license_ids in licenses_by_category
            if license_ids
        ),
        F.when(_is_non_empty(ids), UNKNOWN).otherwise("none"),
    )
    return (
        docs.withColumn("sentence_ids", sentence_ids(utf8().cast("string")))
        .withColumn("licenses", matching_licenses(ids, rules))
        .withColumn("category", strictest_category)
    )


def drop_by_license(
    docs: DataFrame, categories: Collection[str] = ("proprietary", "restricted")
) -> DataFrame:
    """Drop documents whose licence category is in ``categories``, preserving the input columns."""
    scanned_df = scan_licenses(docs.select(F.struct("*").alias("doc"), "text"))
    # Avoid a filter: predicate pushdown would repeat the licence scan for each reference to it.
    allowed_docs = F.when(~F.col("category").isin(list(categories)), F.array("doc"))
    return scanned_df.select(F.inline(allowed_docs))
