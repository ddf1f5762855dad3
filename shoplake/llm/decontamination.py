"""Detect and remove benchmark contamination in training documents using only DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Each benchmark
item is split into sliding windows of ``window_size`` words; a shorter item forms a single window. Document
windows are joined to benchmark windows by hash, then compared word for word to rule out hash collisions.

Null document or item text has no words. Items with a null id still match but are omitted from ``item_ids``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tasks import broadcast_if_small, text_or_empty, unique_column_name
from shoplake.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated when benchmark windows cover at least this percentage of its words.
CONTAMINATION_THRESHOLD_PERCENT = 5
MAX_BROADCAST_BYTES = 64 << 20

# Java regexes match a list of single characters with one table lookup, but test ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_FIRST_WORD_BUCKETS = 1 << 18


def build_benchmark_windows(
    items: DataFrame,
    window_size: int = WINDOW_WORDS,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a lookup table from each window ``hash`` to its ``entries``: the windows and their benchmark item ids."""
    words_df = items.select(
        F.col(id_col).cast("string").alias("item_id"), _words(text_col).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    return materialize(
        words_df.filter(F.size("words") > 0)
        .select("*", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window_size).alias("window"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .groupBy(F.xxhash64("window").alias("hash"))
        .agg(F.collect_list(F.struct("window", "item_ids")).alias("entries"))
    )


def measure_contamination(
    docs: DataFrame,
    windows: DataFrame,
    text_col: str = "text",
    threshold_pct: int = CONTAMINATION_THRESHOLD_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted ``item_ids`` of matching benchmark items, and ``contaminated``.

    If the estimated size of ``windows`` exceeds ``max_broadcast_bytes``, a shuffle join gives the same result.
    Null or empty text has no words and is never contaminated. Long text is scanned without truncation.
    Duplicate rows are preserved, empty input gives empty output, and columns with the same name are overwritten.
    """
    count_col = unique_column_name(docs, "word_count")
    hits_col = unique_column_name(docs, "found")
    counted_df = docs.withColumn(
        count_col,
        F.regexp_count(text_or_empty(text_col), F.lit(_WORD_PATTERN)).cast("long"),
    )
    n_hit = F.coalesce(F.array_size(F.col(hits_col)["hit_words"]), F.lit(0)).cast(
        "long"
    )
    metrics = {
        "n_words": F.col(count_col),
        "n_hit": n_hit,
        "item_ids": F.coalesce(
            F.col(hits_col)["item_ids"], F.array().cast("array<string>")
        ),
        "contaminated": _is_contaminated(n_hit, F.col(count_col), threshold_pct),
    }
    hits = _find_hits(docs, windows, text_col, max_broadcast_bytes)
    return (
        _join_hits(counted_df, hits, text_col, hits_col)
        .withColumns(metrics)
        .drop(count_col, hits_col)
    )


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    text_col: str = "text",
    threshold_pct: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    digest_col = unique_column_name(docs, "digest")
    hits = _find_hits(docs, windows, text_col, MAX_BROADCAST_BYTES)
    contaminated_df = hits.filter(
        _is_contaminated(F.size("hit_words"), F.col("n_words"), threshold_pct)
    )
    contaminated_df = broadcast_if_small(
        contaminated_df.select(F.col("digest").alias(digest_col))
    )
    return docs.join(
        contaminated_df, _digest(text_col) == F.col(digest_col), "left_anti"
    )


def remove_contaminated_spans(
    docs: DataFrame, windows: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Remove each matched word and its trailing separators. Text without matches is unchanged."""
    hits_col = unique_column_name(docs, "found")
    leading_separators = F.regexp_extract(text_col, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(
        text_col, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )

    def remove_hits(words: Column) -> Column:
        unmatched_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), F.col(hits_col)["hit_words"]
        )
        return F.array_join(
            F.transform(unmatched_positions, lambda pos: words[pos]), ""
        )

    # Transform a single-element array so the text is split once rather than on every word lookup.
    cleaned_text = F.concat(
        leading_separators, F.transform(F.array(tokens), remove_hits)[0]
    )
    joined_df = _join_hits(
        docs,
        _find_hits(docs, windows, text_col, MAX_BROADCAST_BYTES),
        text_col,
        hits_col,
    )
    return joined_df.withColumn(
        text_col,
        F.when(F.col(hits_col).isNull(), F.col(text_col)).otherwise(cleaned_text),
    ).drop(hits_col)


def _find_hits(
    docs: DataFrame, windows: DataFrame, text_col: str, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``digest``, ``n_words``, zero-based ``hit_words`` and ``item_ids`` for each distinct text with a match."""
    entries = windows.select(F.inline("entries"))
    # Prefilter of at most _FIRST_WORD_BUCKETS rows listing the window sizes to try at each word; most words have none.
    prefilter = entries.groupBy(_first_word_bucket(F.col("window")[0])).agg(
        F.collect_set(F.size("window")).alias("widths")
    )
    strings = F.concat("window", "item_ids")
    (size_bytes,) = entries.agg(
        F.sum(F.octet_length(F.array_join(strings, "")) + 16 * F.size(strings) + 128)
    ).first()
    lookup_df = (
        F.broadcast(windows) if (size_bytes or 0) <= max_broadcast_bytes else windows
    )

    candidates = (
        docs.select(_digest(text_col).alias("digest"), _words(text_col).alias("words"))
        # posexplode_outer stops the optimizer from adding a filter that would split each text a second time.
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .select("digest", "words", "start", _first_word_bucket(F.col("word")))
        .join(F.broadcast(prefilter), "opening")
        .select("digest", "words", "start", F.explode_outer("widths").alias("width"))
        .selectExpr(
            "digest",
            "size(words) AS n_words",
            "start",
            "slice(words, start + 1, width) AS seen",
        )
        .withColumn("hash", F.xxhash64("seen"))
    )
    matches = (
        candidates.join(lookup_df, "hash")
        .select("*", F.inline("entries"))
        .filter("seen = window")
    )
    spans = F.collect_set(
        F.struct("start", (F.col("start") + F.size("window") - 1).alias("end"))
    )
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"]))
    )
    return materialize(
        matches.groupBy("digest", "n_words").agg(
            F.array_distinct(positions).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _join_hits(
    docs: DataFrame, hits: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    digest_col = unique_column_name(docs, "digest")
    hit_structs = hits.select(
        F.col("digest").alias(digest_col),
        F.struct("hit_words", "item_ids").alias(output_col),
    )
    return (
        docs.withColumn(digest_col, _digest(text_col))
        .join(hit_structs, digest_col, "left")
        .drop(digest_col)
    )


def _is_contaminated(n_hit: Column, n_words: Column, threshold_pct: int) -> Column:
    return (n_hit > 0) & (
        100 * n_hit.cast("long") >= threshold_pct * n_words.cast("long")
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(text_col), _LETTERS.upper(), _LETTERS),
        F.lit(_WORD_PATTERN),
        0,
    )


def _first_word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_FIRST_WORD_BUCKETS)).alias("opening")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
