"""Remove near-duplicate lines with an exact set-similarity join in plain Spark SQL.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). With each line's words in a global order, rarest first,
two similar lines must share a word among their first few, so only those *prefixes* are joined. Length,
positional and bitmap filters (Sandes, Teodoro and Melo, 2017) prune nearly all false positives inside the
join without dropping a true match. The remaining candidates are verified against the actual words.

Identical lines are deduplicated first. Lines in a very long posting list are then compared with its earliest
line, and those that match skip the probe side of the join. This avoids self-joining large near-duplicate clusters.
"""

from __future__ import annotations

import operator
import zlib
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.barriers import add_optimisation_barrier
from tillwise.llm.frames import materialise
from tillwise.operators.joins import semi_join, look_up

OTHER_WHITESPACE = "\t\v\f\r"

# Words are counted by hash bucket, so the frequency table fits in a literal with one byte per bucket.
# Any consistent order gives the exact result; ordering by frequency only keeps the posting lists short.
RARITY_BITS = 20
BUCKETS_PER_PAGE = 2**12
RARITY_STEPS_PER_DOUBLING = 2

# Number of bits of a word's hash used as the prefix join key. Collisions only add candidates.
WORD_BITS = 31

# Each line has a bitmap of all its words. Long lines would saturate it, so they get a second one for half their words.
BITMAP_COLUMNS = ("bits", "half_bits")
SINGLE_BITMAP_MAX_WORDS = 48

LONG_POSTING_LIST_THRESHOLD = 128

# Number of words at the end of each prefix used to detect near-duplicate clusters.
TAIL_WORDS = 2


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    long_list_threshold: int = LONG_POSTING_LIST_THRESHOLD,
) -> DataFrame:
    """Drop each line whose word set has a Jaccard similarity of at least `threshold` with any earlier line's.

    Lines are split on line feeds and ordered by `doc_id` and position; a dropped line still counts as
    earlier. Words are split on ASCII whitespace and compared without normalisation. Returns, for each row of
    `doc_id` and `text`: `n_lines`, `n_removed`, the zero-based `removed_lines`, and the remaining `text`.

    Blank lines are always kept. Null text has no lines and stays null. Rows with the same id are
    ordered by the hash of their text, and identical rows get identical results; rows with a null id are
    dropped. Other columns are ignored. Lines and texts are never truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be a share above 0")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select("doc_id", xxhash64("text").alias("version"), "text").filter(
        "doc_id is not null"
    )
    numbered_lines = texts.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    location = struct("doc_id", "version", "line_no")
    # Sorting by a hash first avoids most string comparisons.
    grouped_lines = numbered_lines.filter(_has_words(col("line"))).groupBy(
        xxhash64("line"), "line"
    )
    distinct_lines = grouped_lines.agg(F.min(location).alias("place")).select(
        "line", "place"
    )
    lines = materialise(
        _with_prefixes(distinct_lines, _build_frequency_table(texts), min_jaccard)
    )

    prepass_duplicates = _find_duplicate_line_ids(
        texts,
        lines,
        _pair_with_earliest_line(lines, min_jaccard, long_list_threshold),
        min_jaccard,
    )
    flagged_lines = look_up(
        lines,
        prepass_duplicates.withColumn("settled", lit(True)),
        ["line_id"],
        ["line_id"],
    ).fillna(False)
    unresolved_lines = flagged_lines.filter(~col("settled"))
    # When both lines are unresolved, the smaller one is on the index side, where a shorter prefix is enough.
    index_prefix_length = when(col("settled"), size("prefix")).otherwise(
        _prefix_length(2 * min_jaccard / (1 + min_jaccard))
    )
    index = _build_postings(
        flagged_lines.withColumn("prefix", F.slice("prefix", 1, index_prefix_length)),
        "settled",
    )
    b_is_smaller = expr("b.size < a.size or b.size = a.size and b.line_id < a.line_id")
    candidates = _find_candidate_pairs(
        _build_postings(unresolved_lines),
        index,
        col("b.settled") | b_is_smaller,
        min_jaccard,
    )
    join_duplicates = _find_duplicate_line_ids(texts, lines, candidates, min_jaccard)

    retained_lines = lines.join(
        prepass_duplicates.union(join_duplicates), "line_id", "left_anti"
    ).select("place.*")
    retained_by_doc = retained_lines.groupBy("doc_id", "version").agg(
        collect_list("line_no").alias("kept")
    )
    return _rebuild_documents(
        texts.join(retained_by_doc, ["doc_id", "version"], "left")
    )


def _has_words(line: Column) -> Column:
    """Check that a line is not blank. Uses `ltrim` because Spark indexes every character before a right trim."""
    return ltrim(line, lit(f" {OTHER_WHITESPACE}")) != ""


def _fields(line: Column) -> Column:
    """Split a line into words, with empty strings between consecutive spaces. Most lines skip the regex."""
    has_other_whitespace = reduce(operator.or_, map(line.contains, OTHER_WHITESPACE))
    return split(
        when(
            has_other_whitespace, regexp_replace(line, f"[{OTHER_WHITESPACE}]", " ")
        ).otherwise(line),
        " ",
    )


def _hash_bucket(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 32 - RARITY_BITS)


def _build_frequency_table(texts: DataFrame) -> bytes:
    """Build a lookup table with one byte per hash bucket, whose CRC-32 increases with the bucket's word count.

    The checksum is the cheapest way in Spark to convert a byte of a literal to a number.
    """
    single_line_texts = texts.select(replace("text", lit("\n"), lit(" ")).alias("text"))
    words = single_line_texts.select(explode(_fields(col("text"))).alias("word"))
    counts = words.groupBy(_hash_bucket(F.hash("word")).alias("id")).count()
    level = char(
        least(
            ceil(log2(coalesce("count", lit(1))) * RARITY_STEPS_PER_DOUBLING), lit(127)
        )
    )
    # Positions in a binary value are 1-based, and position 0 is treated as 1.
    buckets = texts.sparkSession.range(1, 2**RARITY_BITS).join(counts, "id", "left")
    page = array_join(
        sort_array(collect_list(struct("id", level.alias("level"))))["level"], ""
    )
    pages = buckets.groupBy(floor(col("id") / BUCKETS_PER_PAGE)).agg(page).collect()
    bytes_by_checksum = bytes(
        sorted(range(256), key=lambda byte: zlib.crc32(bytes([byte])))
    )
    return (
        "".join(levels for _, levels in sorted(pages))
        .encode("ascii")
        .translate(bytes_by_checksum)
    )


def _prefix_length(min_overlap_ratio: Fraction) -> Column:
    """Return the prefix length that must intersect any subset with at least `min_overlap_ratio` of a line's words."""
    max_mismatch_ratio = 1 - min_overlap_ratio
    return expr(
        f"int(size * {max_mismatch_ratio.numerator}L div {max_mismatch_ratio.denominator}L) + 1"
    )


def _with_prefixes(
    lines: DataFrame, frequency_table: bytes, min_jaccard: Fraction
) -> DataFrame:
    """Replace each line's text with a `line_id`, its word set `size`, its `prefix` hashes and `BITMAP_COLUMNS`.

    Words are deduplicated before hashing, so the size is exact even when hashes collide.
    """

    def frequency_sort_key(word_hash: Column) -> Column:
        frequency_rank = crc32(
            substring(lit(frequency_table), _hash_bucket(word_hash), 1)
        )
        return shiftleft(frequency_rank, WORD_BITS) + word_hash

    def build_bitmap(hashes: Column) -> Column:
        """XOR one bit per word, so the Hamming distance of two bitmaps never exceeds the number of differing words."""

        def flip_bit(bits: Column, word_hash: Column) -> Column:
            # A shift uses only the low six bits of the shift distance.
            return bits.bitwiseXOR(call_function("shiftleft", one, word_hash))

        zero, one = (lit(value).cast("long") for value in (0, 1))
        return aggregate(hashes, zero, flip_bit)

    hashes = col("hashes")
    words = array_except(_fields(col("line")), array(lit("")))
    hashed_lines = lines.withColumn(
        "hashes", transform(words, lambda word: F.hash(word))
    )
    new_columns = {
        "line_id": monotonically_increasing_id(),
        "prefix": F.slice(
            sort_array(transform(hashes, frequency_sort_key)),
            1,
            _prefix_length(min_jaccard),
        ),
        "bits": build_bitmap(hashes),
        "half_bits": when(
            col("size") > SINGLE_BITMAP_MAX_WORDS,
            build_bitmap(F.filter(hashes, lambda word_hash: word_hash < 0)),
        ),
    }
    return (
        hashed_lines.withColumn("size", size(hashes))
        .withColumns(new_columns)
        .drop("line", "hashes")
    )


def _build_postings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    postings = lines.select(
        "line_id",
        "size",
        *BITMAP_COLUMNS,
        *extra_columns,
        posexplode("prefix").alias("position", "word"),
    )
    return postings.withColumn("word", _word(col("word")))


def _word(prefix_entry: Column) -> Column:
    return prefix_entry.bitwiseAND(2**WORD_BITS - 1).cast("int")


def _meets_jaccard_threshold(overlap: Column, min_jaccard: Fraction) -> Column:
    """Check whether lines `a` and `b` reach `min_jaccard` with `overlap` words in common."""
    numerator, denominator = (
        lit(value).cast("long") for value in min_jaccard.as_integer_ratio()
    )
    return (
        overlap * (numerator + denominator)
        >= (col("a.size") + col("b.size")) * numerator
    )


def _pair_with_earliest_line(
    lines: DataFrame, min_jaccard: Fraction, long_list_threshold: int
) -> DataFrame:
    """Pair the lines of each long posting list with its earliest line. The main join finds any pairs this misses.

    In a large near-duplicate cluster the shared words are frequent, so a line's unique words come first in
    its prefix, if at all. Prefixes therefore end in shared words, and only their tails need to be counted.
    """
    tail = F.slice(
        "prefix", greatest(size("prefix") - TAIL_WORDS, lit(0)) + 1, TAIL_WORDS
    )
    tail_postings = _build_postings(lines.withColumn("prefix", tail))
    hot_words = materialise(
        tail_postings.groupBy("word").count().filter(col("count") > long_list_threshold)
    )
    # A hot word is not the first word two lines share, so its position does not bound their overlap.
    postings = _build_postings(lines, "place").withColumn("position", lit(0))
    hot_postings = materialise(semi_join(postings, hot_words, "word", ["line_id"]))
    entry = struct("place", "line_id", "size", *BITMAP_COLUMNS, "position")
    earliest = (
        hot_postings.groupBy("word")
        .agg(F.min(entry).alias("entry"))
        .select("word", "entry.*")
    )
    return _find_candidate_pairs(
        hot_postings,
        earliest.hint("rebalance"),
        col("a.line_id") != col("b.line_id"),
        min_jaccard,
    )


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, condition: Column, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs of lines `a` and `b` that share a word and pass the length, positional and bitmap filters."""
    a_size, b_size = col("a.size"), col("b.size")
    full_xor, half_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in BITMAP_COLUMNS
    )
    hamming_distance = coalesce(
        bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor)),
        bit_count(full_xor),
    )
    length_filter = _meets_jaccard_threshold(least(a_size, b_size), min_jaccard)
    positional_filter = _meets_jaccard_threshold(
        least(a_size - col("a.position"), b_size - col("b.position")), min_jaccard
    )
    bitmap_filter = _meets_jaccard_threshold(
        shiftright(a_size + b_size - hamming_distance, 1), min_jaccard
    )
    pairs = (
        probes.alias("a")
        .join(index.alias("b"), "word")
        .filter(length_filter & positional_filter & bitmap_filter & condition)
    )
    return pairs.select(
        col("a.line_id").alias("a_id"), col("b.line_id").alias("b_id")
    ).distinct()


def _find_duplicate_line_ids(
    texts: DataFrame, lines: DataFrame, candidates: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Verify the candidate pairs and return the `line_id` of the later line in each true match."""
    pairs = materialise(candidates)
    candidate_ids = pairs.select(explode(array("a_id", "b_id")).alias("line_id"))
    candidate_lines = materialise(
        _fetch_lines(texts, semi_join(lines, candidate_ids, "line_id", ["line_id"]))
    )
    for side in "ab":
        with_words = candidate_lines.withColumn(
            "words", array_remove(_fields(col("line")), "")
        ).alias(side)
        pairs = pairs.join(with_words, col(f"{side}_id") == col(f"{side}.line_id"))
    later_id = when(col("a.place") > col("b.place"), col("a_id")).otherwise(col("b_id"))
    is_similar = _meets_jaccard_threshold(
        size(array_intersect("a.words", "b.words")), min_jaccard
    )
    return materialise(
        pairs.filter(is_similar).select(later_id.alias("line_id")).distinct()
    )


def _fetch_lines(texts: DataFrame, requested_lines: DataFrame) -> DataFrame:
    """Return the requested lines with their text. Re-reading it for a few lines is cheaper than storing it for all."""
    entries = collect_list(struct("line_id", "place", "size")).alias("entries")
    entries_by_doc = materialise(
        requested_lines.groupBy("place.doc_id", "place.version").agg(entries)
    )
    docs = look_up(texts, entries_by_doc, ["doc_id", "version"], ["version"]).filter(
        "entries is not null"
    )
    split_docs = docs.select("entries", split("text", "\n").alias("lines"))
    entries_with_text = transform(
        "entries",
        lambda entry: entry.withField("line", col("lines")[entry["place"]["line_no"]]),
    )
    return add_optimisation_barrier(split_docs, "lines").select(
        inline(entries_with_text)
    )


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    """Build each document's output row from the line numbers in its `kept` column."""
    lines = col("lines")
    line_numbers = transform(lines, lambda _, i: i)
    missing_numbers = array_except(line_numbers, coalesce("kept", array()))
    split_docs = docs.withColumn("lines", coalesce(split("text", "\n"), array()))
    with_removed_lines = split_docs.withColumn(
        "removed_lines", F.filter(missing_numbers, lambda i: _has_words(lines[i]))
    )
    remaining_text = array_join(
        transform(array_except(line_numbers, "removed_lines"), lambda i: lines[i]), "\n"
    )
    counts = [
        size(lines).cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
    ]
    text = when(size("removed_lines") > 0, remaining_text).otherwise(col("text"))
    return with_removed_lines.select(
        "doc_id", *counts, "removed_lines", text.alias("text")
    )
