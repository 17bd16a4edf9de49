"""License text detection in documents by diagonal voting.

Every n-gram of ``k`` words in every document is hashed and joined to the template n-grams. A hit
at word ``i`` of a document and word ``j`` of a template votes for the diagonal ``i - j``. A
verbatim copy puts all its votes on one diagonal, and each inserted or deleted word shifts the rest
to a neighbouring one, so neighbouring diagonals are merged into bands. The span of a band with
enough votes is then verified by its word-level edit distance to the template.

Each hit carries the next few words as context, from which the span is reconstructed, so the texts
are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.llm.corpus import select_id_and_text, join_on_id, deduplicate_by_id
from motivemap.llm.license_templates import NOTICES, PHRASES, Template
from motivemap.llm.text_measures import window_hash, window_starts, words
from motivemap.sources.storage import checkpoint, materialize

NGRAM_SIZE = 3
# Words further than this from the last hit count as edits without being compared.
CONTEXT_WORDS = 12
# These limits bound the edit-distance alphabet and the broadcast size, respectively.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodes any word not in the template. Template words use the code points that follow it.
_UNKNOWN_WORD_CODEPOINT = 0x4E00


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    k: int = NGRAM_SIZE,
) -> DataFrame:
    """Scan for license text and return ``(doc_id, n_words, spans)`` for every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``spans`` lists the verified matches in text order, each with its zero-based ``first_word`` and
    ``last_word``, its ``label``, its ``similarity`` and an ``is_phrase`` flag. Every occurrence of
    a phrase is reported. Among other templates that match from the same word, only the most
    similar are reported, including ties.

    Null or empty text has no words or spans, and long text is scanned in full. Rows are
    deduplicated by ``doc_id``, including null. Other columns are ignored, and empty input produces
    empty output.
    """
    template_df = _build_template_table(documents.sparkSession, templates, k)
    hits = materialize(
        _hits(deduplicate_by_id(select_id_and_text(documents)), template_df, k),
        "license-hits",
    )
    votes = hits.filter("template IS NOT NULL").repartition("doc_id")
    spans = _select_best_spans(
        _filter_by_edit_distance(
            _find_candidate_bands(votes, template_df), template_df, k
        )
    )
    lengths = (
        hits.filter("coalesce(start, 0) = 0").select("doc_id", "n_words").distinct()
    )
    return join_on_id(lengths, spans, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _tokenize_license_text(column: str) -> Column:
    return words(
        F.translate(column, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), _WORD_PATTERN
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build one row per template, with its maximum ``edits`` and the minimum votes per band."""
    if not templates or not 1 <= k <= CONTEXT_WORDS:
        raise ConfigurationError(
            f"A scan needs templates and a k from 1 to {CONTEXT_WORDS}."
        )
    template_array = F.arrays_zip(
        F.lit([template.label for template in templates]),
        F.lit([template.text for template in templates]),
        F.lit([float(template.min_similarity) for template in templates]),
    ).cast("array<struct<label: string, text: string, min_similarity: decimal(7, 6)>>")
    template_df = checkpoint(
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "given"))
        .select(
            "template", "given.*", _tokenize_license_text("given.text").alias("wording")
        )
        .withColumn("edits", F.expr("int(floor((1 - min_similarity) * size(wording)))"))
        # Each edit affects at most k of the template's n-grams.
        .withColumn("min_votes", F.expr(f"size(wording) - {k} + 1 - {k} * edits"))
        .drop("text")
    )
    length = F.size("wording")
    shortest, longest, total = template_df.agg(
        F.min(length), F.max(length), F.sum(length)
    ).first()
    if shortest < k or longest > MAX_TEMPLATE_WORDS or total > MAX_TOTAL_WORDS:
        raise ConfigurationError(
            f"Templates have {k} to {MAX_TEMPLATE_WORDS} words each and {MAX_TOTAL_WORDS} in all."
        )
    return template_df


def _hits(texts: DataFrame, templates: DataFrame, k: int) -> DataFrame:
    """Return the n-grams that match a template, plus a row for the start of every document."""
    wording = F.col("wording")
    doc_words = F.col("words")
    start = F.col("start")
    ngrams = templates.select(
        "*", F.explode(window_starts(wording, k)).alias("place")
    ).select(window_hash(wording, F.col("place"), k).alias("gram"), "template", "place")
    return (
        texts.select("doc_id", _tokenize_license_text("text").alias("words"))
        .select("*", F.explode_outer(window_starts(doc_words, k)).alias("start"))
        .join(
            F.broadcast(ngrams),
            window_hash(doc_words, start, k) == F.col("gram"),
            "left",
        )
        .filter("template IS NOT NULL OR coalesce(start, 0) = 0")
        .select(
            "doc_id",
            F.size(doc_words).cast("bigint").alias("n_words"),
            "start",
            "template",
            "place",
            F.slice(doc_words, start + 1, CONTEXT_WORDS).alias("context"),
        )
    )


def _find_candidate_bands(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the bands with enough votes, each with a ``path`` of its hits in text order.

    If a template n-gram matches more than once in a band, the hit on the diagonal with the most
    votes is kept, so no collected list is longer than its template.
    """
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits")
    band_keys = ["doc_id", "template", "band", "min_votes"]
    return (
        hits.groupBy("doc_id", "template", F.expr("start - place AS diagonal"))
        .agg(F.expr("collect_list(struct(start, place, context)) AS hits"))
        .join(
            F.broadcast(templates.select("template", "edits", "min_votes")), "template"
        )
        .withColumns({"opens_band": is_new_band, "votes": F.size("hits")})
        .withColumn("band", F.count_if("opens_band").over(window))
        .select(*band_keys, "votes", F.explode("hits").alias("hit"))
        .groupBy(*band_keys, "hit.place")
        .agg(F.expr("max_by(hit, struct(votes, -hit.start)) AS hit"))
        .groupBy(*band_keys)
        .agg(F.expr("sort_array(collect_list(hit)) AS path"))
        .filter("size(path) >= min_votes")
    )


def _filter_by_edit_distance(
    bands: DataFrame, templates: DataFrame, k: int
) -> DataFrame:
    """Keep the bands whose span is within the template's maximum edit distance.

    Each word is encoded as one character, so ``levenshtein`` computes a word-level distance.
    """
    path, wording = F.col("path"), F.col("wording")

    def to_char(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(_UNKNOWN_WORD_CODEPOINT + F.array_position(wording, word))),
            "UTF-16BE",
        )

    def encode(word_array: Column) -> Column:
        return F.concat_ws("", F.transform(word_array, to_char))

    def encode_segment(hit: Column, index: Column) -> Column:
        length = F.coalesce(F.get(path, index + 1)["start"] - hit["start"], F.lit(k))
        return F.rpad(
            encode(F.slice(hit["context"], 1, length)),
            length,
            chr(_UNKNOWN_WORD_CODEPOINT),
        )

    distance = F.levenshtein(
        F.concat_ws("", F.transform(path, encode_segment)), encode(wording)
    )
    return (
        bands.drop("min_votes")
        .join(F.broadcast(templates), "template")
        .withColumn("distance", distance)
        .filter("distance <= edits")
        .selectExpr(
            "doc_id",
            "bigint(path[0].start) AS first_word",
            f"bigint(element_at(path, -1).start + {k - 1}) AS last_word",
            "label",
            "1 - distance / size(wording) AS similarity",
            "min_similarity = 1 AS is_phrase",
        )
    )


def _select_best_spans(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "first_word", "is_phrase")
    span = F.struct("first_word", "last_word", "label", "similarity", "is_phrase")
    return (
        matches.withColumn("best", F.max("similarity").over(window))
        .filter("similarity = best")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
