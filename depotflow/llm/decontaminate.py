"""Find passages of an evaluation benchmark in training documents, with some words replaced."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.filters import build_filter, passing

# Kept positions of each seed; the others may hold any word.  With these four,
# any 12 words in a row of which two were replaced still share a seed.
MASKS = ((0, 1, 2, 5, 6, 8), (0, 2, 3, 4, 5, 8), (0, 1, 2, 4, 6, 7), (0, 1, 3, 4, 5, 7))
SPAN = 9
MIN_WORDS = 12
MAX_REPLACED = 2
LEAST_WORDS = 5  # an item of fewer words occurs in many texts by chance

WORD = re.compile(r"\w+")
STEPS = np.random.default_rng(9).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased runs of letters, digits and underscores."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, whole: tuple[int, ...] = (), masks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the kept words of each mask at each place where they fit, and those places.

    ``whole`` adds the hashes of all stretches of these lengths, word for word.
    """
    terms = [words[k:] * STEPS[k] for k in range(min(len(words), max([SPAN, *whole])))]
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for salt, kept in [*enumerate(MASKS if masks else ()), *((n, range(n)) for n in whole)]:
        n = len(words) - kept[-1]
        if n > 0:
            found.append(np.sum([terms[k][:n] for k in kept], axis=0) + STEPS[salt])
            places.append(np.arange(n))
    hashes = np.concatenate(found)
    return hashes ^ (hashes >> np.uint64(31)), np.concatenate(places)


def overlap(text: np.ndarray, item: np.ndarray, shift: int, min_words: int, max_replaced: int) -> tuple[int, int, int]:
    """Where ``text`` repeats ``item`` laid at ``shift``: first word, word after the last, equal words.

    The stretch is the union of all windows of ``min_words`` words (of the whole
    item, if shorter, and then without other words) with at most ``max_replaced`` other words; (0, 0, 0) if none.
    """
    max_replaced = max_replaced if len(item) >= min_words else 0
    low, high = max(0, shift), min(len(text), shift + len(item))
    window = min(min_words, len(item))
    if high - low < window:
        return 0, 0, 0
    same = text[low:high] == item[low - shift:high - shift]
    total = np.r_[0, np.cumsum(same)]
    good = np.flatnonzero(total[window:] - total[:-window] >= window - max_replaced)
    if not len(good):
        return 0, 0, 0
    first, last = int(good[0]), int(good[-1]) + window
    return low + first, low + last, int(total[last] - total[first])


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", min_words: int = MIN_WORDS,
                          max_replaced: int = MAX_REPLACED) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns one row per document text and item: ``doc_id``, ``item_id``,
    ``first_word``, ``end_word`` (word positions in the document), ``n_equal``
    (words of the stretch that are equal) and ``text_hash`` (``xxhash64`` of the
    document's text, to find the very row).  A document is listed if ``min_words``
    words in a row recur in it with at most ``max_replaced`` of them replaced, or
    a whole shorter item word for word.  Case and punctuation do not count.
    Items of fewer than five words say too little and match nothing; null and
    empty texts on either side match nothing either.  Repeated rows
    give one result; null ids are carried as they are.

    Only documents with a seed that passes a Bloom filter of the benchmark
    leave the scan, as word hashes around their hits, so the joins handle
    candidates, not the corpus.
    """
    def hash_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"item_id": frame["item_id"],
                                "words": [word_hashes(t).view(np.int64) for t in frame["text"]]})

    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct())
    items = items.mapInPandas(hash_items, f"item_id {items.schema['item_id'].dataType.simpleString()}, words array<long>")
    items = items.checkpoint()

    def seed_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, words in zip(frame["item"], frame["words"]):
                n = len(words)
                hashes, places = seeds(np.asarray(words, np.int64).view(np.uint64), () if n >= min_words else (n,), n >= min_words)
                yield pd.DataFrame({"item": item, "seed": hashes.view(np.int64), "item_place": places})

    texts = items.withColumn("item", F.xxhash64("words"))
    item_seeds = texts.select("item", "words").dropDuplicates(["item"]).filter(F.size("words") >= LEAST_WORDS).mapInPandas(
        seed_items, "item long, seed long, item_place long")
    sizes = items.groupBy(F.least(F.size("words"), F.lit(min_words)).alias("n")).agg(F.sum(F.size("words")).alias("words")).collect()
    short = tuple(sorted(r["n"] for r in sizes if LEAST_WORDS <= r["n"] < min_words))
    n_seeds = len(MASKS) * sum(r["words"] for r in sizes)
    bloom = docs.sparkSession.sparkContext.broadcast(build_filter(item_seeds.select("seed"), n_seeds))

    def regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text_hash, text in zip(frame["doc_id"], frame["text_hash"], frame["text"]):
                words = word_hashes(text)
                found, places = seeds(words, short)
                hit = passing(found, bloom.value)
                if not len(hit):
                    continue
                hit = hit[np.argsort(places[hit], kind="stable")]
                at = places[hit]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > min_words) + 1):
                    low = max(0, int(at[part[0]]) - min_words)
                    high = int(at[part[-1]]) + SPAN + min_words
                    out.append((doc_id, text_hash, low, words[low:high].view(np.int64),
                                found[hit[part]].view(np.int64), at[part] - low))
            yield pd.DataFrame(out, columns=["doc_id", "text_hash", "low", "words", "seeds", "places"])

    doc_type = docs.schema[id_col].dataType.simpleString()
    found = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
             .mapInPandas(regions, f"doc_id {doc_type}, text_hash long, low long, words array<long>, seeds array<long>, places array<long>")
             .withColumn("region", F.xxhash64("words")).checkpoint())

    passages = found.dropDuplicates(["region"]).select("region", "words", "seeds", "places")
    places = (passages.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
              .select("region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
              .join(item_seeds, "seed").select("region", "item", (F.col("place") - F.col("item_place")).alias("shift"))
              .distinct())

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [overlap(np.asarray(w), np.asarray(i), s, min_words, max_replaced)
                     for w, i, s in zip(frame["words"], frame["item_words"], frame["shift"])]
            frame[["first", "end", "n_equal"]] = np.array(spans, np.int64).reshape(-1, 3)
            yield frame.loc[frame["end"] > 0, ["region", "item", "first", "end", "n_equal"]]

    verified = (places.join(passages.select("region", "words"), "region")
                .join(texts.select("item", F.col("words").alias("item_words")).dropDuplicates(["item"]), "item")
                .mapInPandas(verify, "region long, item long, first long, end long, n_equal long"))
    best = F.max_by(F.struct("first_word", "end_word", "n_equal"), F.struct("n_equal", -F.col("first_word")))
    return (found.select("doc_id", "text_hash", "low", "region").join(verified, "region")
            .join(texts.select("item", "item_id"), "item")
            .withColumn("first_word", F.col("low") + F.col("first")).withColumn("end_word", F.col("low") + F.col("end"))
            .groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.*", "text_hash"))


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; all columns stay as they are."""
    leaked = contaminated_passages(docs, benchmark, text_col=text_col, **options).select(
        F.col("text_hash").alias("__leaked")).distinct()
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["__leaked"], "left_anti")
