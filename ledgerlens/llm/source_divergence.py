"""How far the sources of a language differ in their words.

Every text is split into terms in one pass over its bytes: a translation table lowers A-Z and
blanks all separators.  Each document's counter gives how often a term occurs and that it occurs
there at all; Arrow adds these up before anything is shuffled.  A language keeps the terms of
enough documents, each source gets smoothed shares of them in whole billionths, and sources are
compared by the sum of differences.

Sources are compared in blocks of terms: a block holds the shares of all sources for some
thousand terms and returns one sum for each pair of sources, never a row per term and pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
BLOCK_CELLS = 2_000_000
COUNTED_AT_ONCE = 500_000
# Lower-case letters and all bytes of other scripts stay, A-Z become lower-case, the rest blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, count long, documents long"


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term of a UTF-8 text."""
    return Counter(text.translate(_TERM_BYTES).split())


def _summed(groups: list[tuple[str, str]], sizes: list[int], terms: list[bytes], counts: list[int]) -> pa.RecordBatch:
    """Documents' counters added up by group and term."""
    names = {group: i for i, group in enumerate(dict.fromkeys(groups))}
    owner = np.repeat([names[group] for group in groups], sizes)
    added = (pa.table({"group": owner, "term": pa.array(terms, pa.binary()), "count": pa.array(counts, pa.int64())})
             .group_by(["group", "term"]).aggregate([("count", "sum"), ("count", "count")]))
    group = added["group"].combine_chunks()
    langs, sources = (pa.array([name[i] for name in names], pa.string()).take(group) for i in (0, 1))
    return pa.RecordBatch.from_arrays(
        [langs, sources, added["term"].combine_chunks().cast(pa.string()), added["count_sum"].combine_chunks(),
         added["count_count"].combine_chunks()], names=["lang", "source", "term", "count", "documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups, sizes, terms, counts = [], [], [], []
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(),
                                      batch["text"].cast(pa.binary())):
            own = term_counts(text.as_py())
            groups.append((lang, source))
            sizes.append(len(own))
            terms += own
            counts += own.values()
            if len(terms) >= COUNTED_AT_ONCE:
                yield _summed(groups, sizes, terms, counts)
                groups, sizes, terms, counts = [], [], [], []
    if terms:
        yield _summed(groups, sizes, terms, counts)


def _share(count: str, total: str) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exactly; 1 where a language keeps no term."""
    return F.expr(f"1 + coalesce((1000000000BD * ({count} + 5)) div nullif({total} + 5 * terms, 0), 0)")


def _differences(block: pd.DataFrame) -> pd.DataFrame:
    """For each pair of sources the sum of the differences of their shares over a block of terms."""
    is_source = block["term"].isna()
    sources = block[is_source].sort_values("source", ignore_index=True)
    rows = block[~is_source]
    term, names = pd.factorize(rows["term"])
    shares = np.repeat(sources["share"].to_numpy()[:, None], len(names), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(rows["source"]), term] = rows["share"]
    values = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    left, right = np.nonzero(~np.eye(len(sources), dtype=bool))
    name = sources["source"].to_numpy()
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": name[left], "item": name[right], "value": values[left, right]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for every source of a language.

    Part ``pair`` lists all other sources of the language by how far their term shares lie apart,
    part ``term`` the ``top_terms`` terms that the source uses most above the language's own share.
    Null texts, languages and sources count as empty ones.  A source without terms has the shares
    of no occurrences; a language that keeps no terms has differences of 0; an empty table gives
    no rows.  Repeated rows count as often as they stand there; further columns are ignored.
    """
    rows = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    # Partitioned by term once, for the sums per source and per language alike.
    per_source = (rows.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term").groupBy("lang", "term", "source")
                  .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    of_language = Window.partitionBy("lang", "term")
    kept = stored(per_source.withColumns({"lang_documents": F.sum("documents").over(of_language),
                                          "lang_count": F.sum("count").over(of_language)})
                  .where(F.col("lang_documents") >= min_documents)
                  .select("lang", "source", "term", "count", "lang_count"), "source_terms")

    languages = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
               .fillna(0, ["total", "terms", "lang_total"]))
    cells = F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))
    # One row for each source; Spark broadcasts the stored table if it is small.
    sources = stored(sources.withColumn("blocks", F.ceil((cells + 1) / BLOCK_CELLS)), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumns({
        "share": _share("count", "total"), "lang_share": _share("lang_count", "lang_total"),
        "block": F.pmod(F.xxhash64("term"), "blocks")})
    every_source = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                                  F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share"))
    pairs = (shares.select(every_source.columns).unionByName(every_source).groupBy("lang", "block")
             .applyInPandas(_differences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (shares.where("share > lang_share")
               .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
               .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top_terms))
    ranked = pairs.withColumn("rank", F.row_number().over(first)).withColumn("part", F.lit("pair"))
    return (ranked.unionByName(typical.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
