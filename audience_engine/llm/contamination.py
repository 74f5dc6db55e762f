"""Finding benchmark passages in training texts by winnowing.

Every window of ``SPAN`` words keeps the smallest hash of its word k-grams as its
fingerprint.  Equal windows have equal fingerprints, so no shared passage of ``SPAN`` words
or more can be missed.  Overlapping windows mostly agree on their fingerprint, and most
texts hold none of the benchmark's, which a table of fixed size tells within the task.

The fingerprints that are left are joined with the benchmark's.  A hit is extended to whole
windows in the same join, by their hashes: on the fingerprint alone, a common phrase would
pair all texts with all items that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.shingles import BYTE_VALUES, mix, powers, word_blocks
from audience_engine.session import store
from audience_engine.sources.tables import read_table

SPAN, GRAM = 10, 7
#: The table of fingerprints that occur in the benchmark has this many bits: 4 MB.
TABLE_LOG2 = 25
#: Words are runs of ASCII digits and letters and of all non-ASCII characters.
WORD_VALUES = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], BYTE_VALUES, np.uint64(0))

WINDOWS = "windows array<struct<fingerprint:bigint,window:bigint,start:bigint,span:int>>"


def _gram_hashes(words: np.ndarray, starts: np.ndarray | None, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row from these starts, or from all."""
    total = np.zeros(len(words) - size + 1 if starts is None else len(starts), "u8")
    for i, power in enumerate(powers(size)):
        total += (words[i:len(words) - size + 1 + i] if starts is None else words[starts + i]) * power
    return mix(total + np.uint64(size))


def _windows(words: np.ndarray, left: np.ndarray, span: int, gram: int, bits: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Fingerprint, hash and start of the windows of ``span`` words whose fingerprint is in the table.

    ``left`` tells how many words of its text begin at each word.
    """
    gram = min(gram, span)
    if len(words) < span:
        return np.zeros(0, "u8"), np.zeros(0, "u8"), np.zeros(0, "i8")
    grams = _gram_hashes(words, None, gram)
    least = grams[:len(words) - span + 1].copy()
    for i in range(1, span - gram + 1):
        np.minimum(least, grams[i:len(least) + i], out=least)
    wanted = left[:len(least)] >= span
    if bits is not None:
        slots = least >> np.uint64(64 - TABLE_LOG2)
        wanted &= (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1")) & 1 > 0
    starts = np.flatnonzero(wanted)
    return least[starts], _gram_hashes(words, starts, span), starts


def _window_task(batches: Iterator[pa.RecordBatch], spans: list[int] | None, span: int, gram: int, table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each text its number of words and its windows: of these ``spans``, or of all its words if it has fewer."""
    bits = table and table.value
    struct = schema.field(schema.names[-1]).type.value_type
    for batch in batches:
        row = 0
        for words, counts in word_blocks(batch.column(batch.num_columns - 1), WORD_VALUES):
            ends = np.cumsum(counts)
            begins = ends - counts
            left = np.repeat(ends, counts) - np.arange(len(words))
            if spans is None:  # the benchmark's own: a short item is one window
                short = np.flatnonzero((counts > 0) & (counts < span))
                found = [(*_windows(words, left, span, gram, bits), span)]
                for size in np.unique(counts[short]).tolist():
                    grams, windows, starts = _windows(words, left, size, gram, bits)
                    whole = np.isin(starts, begins[short[counts[short] == size]])
                    found.append((grams[whole], windows[whole], starts[whole], size))
            else:
                found = [(*_windows(words, left, size, gram, bits), size) for size in spans]
            grams, windows, starts = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, "i8") for i in range(3))
            sizes = np.repeat(np.array([f[3] for f in found], "i4"), [len(f[0]) for f in found])
            order = np.argsort(starts, kind="stable")
            text = np.searchsorted(ends, starts[order], "right")
            lists = pa.StructArray.from_arrays(
                [pa.array(grams[order].view("i8")), pa.array(windows[order].view("i8")), pa.array(starts[order] - begins[text]),
                 pa.array(sizes[order])], fields=list(struct))
            offsets = np.searchsorted(text, np.arange(len(counts) + 1)).astype("i4")
            kept = batch.slice(row, len(counts)).columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, "i8"), pa.ListArray.from_arrays(offsets, lists).cast(schema.field(schema.names[-1]).type)],
                                             schema=schema)
            row += len(counts)


def _fingerprint_table(windows: DataFrame) -> np.ndarray:
    """One bit for each range of fingerprints, set if the benchmark has one there; its size is fixed."""
    slot = F.shiftrightunsigned("fingerprint", 64 - TABLE_LOG2)
    pieces = windows.groupBy(F.shiftright(slot, 15).alias("piece")).agg(F.bitmap_construct_agg(slot.bitwiseAND(2**15 - 1)).alias("bits"))
    table = np.zeros((2 ** (TABLE_LOG2 - 15), 2**12), "u1")
    for piece, bits in pieces.collect():
        table[piece] = np.frombuffer(bits, "u1")
    return table.ravel()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Report which words of each text also stand in a benchmark item, ``span`` or more in a row.

    An item with fewer words counts where all of them stand in a row.  A-Z count as a-z.
    A null or empty text has no words.  Repeated ids or texts are rows of their own; items
    are named by their distinct ids, null ones left out.  Other columns are ignored.

    Returns ``(doc_id, n_words, n_hit, hits, items)``: how many words lie in a hit, the
    windows found as ``(start, end)`` in words, in order, and the sorted ids of the items.
    """
    spark = docs.sparkSession
    items = map_batches(benchmark.select(F.col(item_id_col).cast("string").alias("item"), item_text_col), _window_task, ["item"],
                        f"n_words long, {WINDOWS}", spans=None, span=span, gram=gram, table=None)
    key = ["fingerprint", "window"]
    known = store(items.select("item", F.inline("windows")).groupBy(*key, "span")
                  .agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("item_set", F.xxhash64("items")))
    spans = [row["span"] for row in known.select("span").distinct().collect()]  # at most ``span`` of them
    table = spark.sparkContext.broadcast(_fingerprint_table(known))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    profiles = store(map_batches(texts, _window_task, ["doc_id", "row"], f"n_words long, {WINDOWS}", spans=spans, span=span, gram=gram, table=table))
    hits = (profiles.select("row", F.inline("windows")).join(known.select(*key, "item_set"), key)
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("span")).alias("end")))).alias("hits"),
                                F.array_sort(F.collect_set("item_set")).alias("item_sets")))
    hits = store(hits)
    # Texts that share a passage name the same items, which are put together once for all of them.
    named = (hits.select("item_sets").distinct().withColumn("item_set", F.explode("item_sets"))
             .join(known.select("item_set", "items").dropDuplicates(["item_set"]), "item_set")
             .select("item_sets", F.explode("items").alias("item"))
             .groupBy("item_sets").agg(F.array_sort(F.collect_set("item")).alias("items")))

    nothing = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate("hits", nothing, lambda a, hit: F.struct(
        F.greatest(a["reached"], hit["end"]).alias("reached"),
        (a["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(a["reached"], hit["start"]))).alias("words")))["words"]
    found = hits.join(named, "item_sets", "left").select("row", covered.alias("n_hit"), "hits", "items")
    return profiles.select("doc_id", "row", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("hits", "items")])


def run_find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the documents that quote ten words or more of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
