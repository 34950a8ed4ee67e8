"""License notice detection with a positional inverted index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. The words with the highest inverse
document frequency (IDF) in each template become its postings. The second pass looks up those words in
every document and groups the hits by the template start position they imply. A position is a match if
its hits cover enough of the template's weight and all key phrases match exactly.
Only a few numbers per document and per rare word are shuffled.
"""

import json
import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tilltune.llm.frames import text_or_empty
from tilltune.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

# Words are runs of digits, lowercase letters and non-ASCII characters, matched after lowercasing A-Z.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Index a template's rarest words until they cover this fraction of its total IDF, which excludes common words.
_INDEXED_SHARE = 0.85
_POSTINGS_SCHEMA = """array<struct<
    word: string, template: int, offset: int, weight: double, phrases: array<struct<lead: int, words: array<string>>>
>>"""
_DOCUMENT_KEY = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*NAME_TEMPLATES, *NOTICE_TEMPLATES),
    min_score: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches`, ordered by position, for each input row.

    Each match has the template's zero-based word offset `start` (negative if the text begins partway
    through it), its `template` index in `templates`, its `label`, and a `score`: the IDF-weighted fraction
    of its rare words found at the expected positions. Words outside the key phrases may therefore differ.

    Null or empty texts have no words and no matches. Null IDs, duplicate IDs and duplicate rows are all
    preserved. Other columns are ignored.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    tokenized_docs = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), words.alias("words")
    )
    idf = _compute_idf(
        tokenized_docs,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template_id, template, idf)
    ]

    labels = lit([template.label for template in templates])
    phrase_counts = lit(
        [len(_tokenize_key_phrases(template)) for template in templates]
    )
    is_match = (col("verified") == get(phrase_counts, "template")) & (
        col("score") >= min_score
    )
    match = struct("start", "template", get(labels, "template").alias("label"), "score")
    return (
        _score_alignments(tokenized_docs, postings)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(when(is_match, match))).alias("matches"),
            F.max("copies").alias("copies"),
        )
        .select("doc_id", "n_words", "matches", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_words", "matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or (template.text,)]


def _compute_idf(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each vocabulary word's IDF. An empty token is added to every document to get the document count."""
    matched_words = array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    doc_freqs = dict(
        tokenized_docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_freqs.get("", 0) + 2) / (doc_freqs.get(word, 1) + 0.5))
        for word in vocabulary
    }


def _build_postings(
    template_id: int, template: LicenseTemplate, idf: Mapping[str, float]
) -> Iterator[dict]:
    """Yield postings for the template's rare words.

    The rarest word of each key phrase is always indexed, and its posting stores the phrase.
    """
    words = _tokenize(template.text)
    weights = [idf[word] for word in words]
    phrases_by_offset: dict[int, list[dict]] = {}
    remaining_weight = _INDEXED_SHARE * sum(weights)
    for offset in sorted(range(len(words)), key=weights.__getitem__, reverse=True):
        if remaining_weight > 0:
            phrases_by_offset[offset] = []
            remaining_weight -= weights[offset]
    for phrase in _tokenize_key_phrases(template):
        start = next(
            (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), None
        )
        if start is None or not phrase:
            raise ValueError(f"a key phrase of {template.label} is not in its text")
        anchor = max(range(start, start + len(phrase)), key=weights.__getitem__)
        phrases_by_offset.setdefault(anchor, []).append(
            {"lead": anchor - start, "words": phrase}
        )
    total_weight = sum(weights[offset] for offset in phrases_by_offset)
    for offset, phrases in phrases_by_offset.items():
        weight = weights[offset] / total_weight
        yield {
            "word": words[offset],
            "template": template_id,
            "offset": offset,
            "weight": weight,
            "phrases": phrases,
        }


def _score_alignments(tokenized_docs: DataFrame, postings: Sequence[dict]) -> DataFrame:
    """Compute the `score` and `verified` phrase count for each `template` and `start` implied by a rare word.

    Every document also gets one row with a null template, so it stays in the result without an extra join.
    """
    context_radius = (
        max(
            (
                len(phrase["words"])
                for posting in postings
                for phrase in posting["phrases"]
            ),
            default=1,
        )
        - 1
    )
    indexed_words = sorted({posting["word"] for posting in postings})
    index = tokenized_docs.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(postings)), _POSTINGS_SCHEMA))
    )

    def build_hit(word: Column, position: Column) -> Column:
        context = F.slice(
            "words",
            greatest(position - context_radius, lit(0)) + 1,
            2 * context_radius + 1,
        )
        hit = struct(
            word.alias("word"), position.alias("position"), context.alias("context")
        )
        return when(word.isin(indexed_words), hit)

    def matches_context(phrase: Column) -> Column:
        phrase_start = least("position", lit(context_radius)) - phrase["lead"]
        return when(
            phrase_start >= 0,
            F.slice("context", phrase_start + 1, size(phrase["words"]))
            == phrase["words"],
        )

    hits = array_append(array_compact(transform("words", build_hit)), lit(None))
    copies = count("*") / greatest(size(collect_set("offset")), lit(1))
    return (
        tokenized_docs.select(
            "doc_id",
            "text_hash",
            size("words").cast("long").alias("n_words"),
            hits.alias("hits"),
        )
        .select(*_DOCUMENT_KEY, inline_outer("hits"))
        .join(broadcast(index), "word", "left")
        .withColumn("verified", array_size(F.filter("phrases", matches_context)))
        .groupBy(
            *_DOCUMENT_KEY,
            "template",
            (col("position") - col("offset")).cast("long").alias("start"),
        )
        .agg(
            F.round(F.sum("weight") / copies, 9).alias("score"),
            (F.sum("verified") / copies).alias("verified"),
            copies.cast("long").alias("copies"),
        )
    )
