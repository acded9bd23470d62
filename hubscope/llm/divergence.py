"""How far the word use of sources differs within each language, and which terms set a source apart.

Every source has a share of each term of its language, smoothed and scaled to whole numbers. The difference of two
shares depends only on how often each of the two sources uses the term, so terms with equal counts are handled together:
each source keeps a bitmap of terms per count, the terms that it never uses being the complement of all others. The
number of terms in which one source has count x and another has count y is then the number of common bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.stored import stored

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: The whole that shares are parts of.
SCALE = 1_000_000_000
#: Counts of terms by source that one task compares at once.
SHARD_COUNTS = 1 << 19
#: Distinct terms that a worker counts before it hands them on.
MAX_COUNTED = 500_000

#: Turns ASCII letters to lower case and everything else of ASCII to spaces; other bytes belong to terms.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))

COUNTS = "lang string, source string, term string, n long, documents long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; a row without a term for every group that occurs."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    counted = 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        while groups:
            (lang, source), (n, documents) = groups.popitem()
            terms = pa.array([None, *n], pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(terms)), pa.array([source] * len(terms)), terms, pa.array([0, *n.values()], pa.int64()),
                                   pa.array([0, *(documents[t] for t in n)], pa.int64())], names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            n, documents = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
            counted -= len(n)
            n.update(terms)
            documents.update(set(terms))
            counted += len(n)
            # A batch may hold thousands of long texts, so its end would be too late to look.
            if counted >= MAX_COUNTED:
                yield from handed_on()
                counted = 0
    yield from handed_on()


def _share(n: str, total: str) -> str:
    """SQL for the scaled, smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms."""
    return f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(20, 0)) div CAST(greatest({total} + 2 * terms, 1) AS DECIMAL(20, 0))"


def _difference(p, q):
    """The squared difference of shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def joint_differences(source: np.ndarray, n: np.ndarray, share: np.ndarray, term: np.ndarray, total: np.ndarray, zero_share: np.ndarray) -> np.ndarray:
    """The summed differences of every two sources over a set of terms.

    ``source``, ``n``, ``share``, ``term`` and ``total`` describe each count above 0: the source's number, the count, the
    source's share, the term and its count in the language. ``zero_share`` has each source's share of a term that it
    never uses. Returns a square matrix.
    """
    sources = len(zero_share)
    out = np.zeros((sources, sources), np.int64)
    distinct, first, which = np.unique(term, return_index=True, return_inverse=True)
    # Rare terms have few distinct counts, so many of them share a bitmap; frequent ones come 64 at a time.
    order = np.argsort(total[first], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_place = np.argsort(place[which], kind="stable")
    sorted_place = place[which][by_place]
    low = 0
    while low < len(distinct):
        size = 64 * max(1, 64 // max(1, int(total[first[order[low]]])))
        own = by_place[slice(*np.searchsorted(sorted_place, [low, low + size]))]
        size = min(size, len(distinct) - low)
        words = -(-size // 64)
        levels, level = np.unique(np.stack([source[own], n[own]]), axis=1, return_inverse=True)
        level = level.ravel()
        bits = np.zeros((levels.shape[1] + sources, words), np.uint64)
        at = place[which[own]] - low
        np.bitwise_or.at(bits, (level, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        of = np.concatenate([levels[0], np.arange(sources)])
        shares = np.concatenate([np.zeros(levels.shape[1], np.int64), zero_share])
        shares[level] = share[own]
        # What a source never uses is the complement of the terms that it uses.
        used = np.zeros((sources, words), np.uint64)
        np.bitwise_or.at(used, levels[0], bits[:levels.shape[1]])
        full = np.full(words, ~np.uint64(0))
        if size % 64:
            full[-1] = (np.uint64(1) << np.uint64(size % 64)) - np.uint64(1)
        bits[levels.shape[1]:] = full & ~used
        by_source = np.argsort(of, kind="stable")
        bits, shares, of = bits[by_source], shares[by_source], of[by_source]
        begins = np.searchsorted(of, np.arange(sources))
        step = max(1, (1 << 21) // len(of))
        for a in range(0, len(of), step):
            cells = np.zeros((len(of[a:a + step]), len(of)), np.int64)
            for w in range(words):
                cells += np.bitwise_count(bits[a:a + step, None, w] & bits[None, :, w])
            cells *= _difference(shares[a:a + step, None], shares[None, :])
            np.add.at(out, of[a:a + step], np.add.reduceat(cells, begins, axis=1))
        low += size
    return out


def _pairs(key: tuple, group: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over one shard of its terms."""
    zero = group.filter(pa.compute.is_null(group["term"])).sort_by("source")
    counts = group.filter(pa.compute.is_valid(group["term"]))
    names = zero["source"].combine_chunks()
    source = pa.compute.index_in(counts["source"], value_set=names).to_numpy().astype(np.int64)
    term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    out = joint_differences(source, counts["n"].to_numpy(), counts["share"].to_numpy(), term, counts["total"].to_numpy(), zero["share"].to_numpy())
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table([pa.array([key[0].as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(out[a, b])],
                    names=["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the word use of all sources of each language, over all documents.

    Terms are runs of letters (ASCII ones in lower case, and every character beyond ASCII). A language keeps the terms that
    at least 10 of its documents hold. Null texts, languages and sources count as empty strings, repeated rows as documents
    of their own; other columns are ignored, and an empty table gives an empty one.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, ``item`` is another source of
    the language and ``value`` the sum of their differences over all kept terms. In part ``term``, ``item`` is one of the ten
    terms that the source uses most above the language's average, and ``value`` that difference. Ranks go from the largest
    value down; equal values are ordered by item.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = (documents.select(columns).mapInArrow(_term_counts, COUNTS)
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    counts = stored(counts, "term-counts")
    kept = (counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
            .filter(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "total"))
    used = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "total"), "kept-terms")

    languages = (counts.filter("term IS NULL").groupBy("lang").agg(F.count("*").alias("sources"))
                 .join(used.select("lang", "term", "total").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total")), "lang", "left")
                 .na.fill(0, ["terms", "lang_total"]).withColumn("shards", F.expr(f"1 + terms * sources div {SHARD_COUNTS}")))
    groups = (counts.filter("term IS NULL").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("group_total")), ["lang", "source"], "left")
              .na.fill(0, ["group_total"]).join(languages, "lang"))
    groups = stored(groups, "sources")

    rows = used.join(groups, ["lang", "source"]).withColumn("share", F.expr(_share("n", "group_total")))
    shares = rows.select("lang", F.expr("pmod(xxhash64(term), shards)").alias("shard"), "source", "term", "n", "total", "share")
    never = groups.select("lang", F.explode(F.expr("sequence(0L, shards - 1)")).alias("shard"), "source", F.lit(None).cast("string").alias("term"),
                          F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"), F.expr(_share("0", "group_total")).alias("share"))
    pairs = (shares.unionByName(never).groupBy("lang", "shard").applyInArrow(_pairs, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = (rows.withColumn("lang_share", F.expr(_share("total", "lang_total"))).filter("share > lang_share")
             .selectExpr("lang", "source", "term AS item", "(share - lang_share) * (share - lang_share) div (share + lang_share) AS value"))
    ranked = "CAST(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS INT) AS rank"
    return (pairs.selectExpr("lang", "source", "'pair' AS part", "item", "value", ranked)
            .unionByName(terms.selectExpr("lang", "source", "'term' AS part", "item", "value", ranked).filter(F.col("rank") <= TOP_TERMS)))
