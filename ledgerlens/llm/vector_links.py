"""Embedding near-duplicates by int8 tile products with exact error bounds.

Vectors are compared in square tiles, of which only signed bytes travel: unit vectors are
rounded to such codes, whose products are exact in single precision, and the rounding error of
each vector bounds how far such a product can lie from the true cosine.  That settles nearly
all pairs.  Vectors with a pair left open meet once more in double precision.  A pair of tiles
returns link counts and the smallest vector of each local component, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import cut

COSINE = 0.9
TILE_VECTORS = 8192
_BLOCK = 512
_EXACT_FLOAT = 1 << 24
_SLACK = 2e-6
_LINKS = "vec_id long, links long, nearest long"


def _unit_vectors(embeddings: pd.Series) -> np.ndarray:
    values = np.stack(embeddings.to_numpy()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


class _Tile:
    """Vectors as byte codes, each with the size of its steps and its rounding error."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, step: np.ndarray, error: np.ndarray):
        self.ids, self.step, self.error = ids, step, error
        self.codes = codes.astype(np.float32 if codes.shape[1] * 127 * 127 < _EXACT_FLOAT else np.float64)

    @staticmethod
    def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = 127 / np.abs(unit).max(axis=1, keepdims=True)
        codes = np.rint(unit * scale)
        error = np.linalg.norm(unit - codes / scale, axis=1)
        return codes.astype(np.int8), (1 / scale[:, 0]).astype(np.float32), error.astype(np.float32)


def _sift(a: _Tile, b: _Tile, rows: slice, columns: slice, cosine: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Which vectors of two blocks link for certain, and which pairs stay open; null if neither."""
    near = a.codes[rows] @ b.codes[columns].T
    near *= a.step[rows, None]
    near *= b.step[columns]
    near -= cosine
    error_a, error_b = a.error[rows, None], b.error[columns]
    # No pair of the blocks has a wider bound than this one.
    widest = error_a.max() + (1 + error_a.max()) * error_b.max() + _SLACK
    if near.max() < -widest:
        return None
    bound = error_a + (1 + error_a) * error_b + np.float32(_SLACK)
    linked, unsure = near > bound, np.abs(near) <= bound
    if a is b and rows == columns:
        np.fill_diagonal(linked, False)
        np.fill_diagonal(unsure, False)
    return (linked, unsure) if linked.any() or unsure.any() else None


def _sifted_blocks(a: _Tile, b: _Tile, cosine: float) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """``_sift`` for all blocks of two tiles, or for each pair of blocks of one tile once."""
    for i in range(0, len(a.ids), _BLOCK):
        for j in range(i if a is b else 0, len(b.ids), _BLOCK):
            rows, columns = slice(i, i + _BLOCK), slice(j, j + _BLOCK)
            found = _sift(a, b, rows, columns, cosine)
            if found is not None:
                yield rows, columns, *found


def _smallest_linked(left: np.ndarray, right: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Labels spread over links until each component has its smallest one."""
    while True:
        spread = labels.copy()
        np.minimum.at(spread, left, labels[right])
        np.minimum.at(spread, right, spread[left])
        if (spread == labels).all():
            return labels
        labels = spread


def _block_stars(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the components of a block: each row and column with one other."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    own = linked[np.ix_(rows, columns)]
    if own.sum() <= 4 * (len(rows) + len(columns)):
        left, right = np.nonzero(own)
        return rows[left], columns[right]
    row_label, none = np.arange(len(rows)), len(rows)
    while True:
        column_label = np.where(own, row_label[:, None], none).min(axis=0)
        spread = np.minimum(row_label, np.where(own, column_label, none).min(axis=1))
        if (spread == row_label).all():
            break
        row_label = spread
    # A component's first row links to its first column; the rest hang on these two.
    first_column = np.full(len(rows), len(columns))
    np.minimum.at(first_column, column_label, np.arange(len(columns)))
    return (np.concatenate([rows, rows[column_label]]), np.concatenate([columns[first_column[row_label]], columns]))


def _tally(a: _Tile, b: _Tile, blocks: Iterable[tuple[slice, slice, np.ndarray]]) -> pd.DataFrame:
    """Link counts and local component labels from the links of each pair of blocks."""
    shift = 0 if a is b else len(a.ids)
    ids = a.ids if a is b else np.concatenate([a.ids, b.ids])
    counts, left, right = np.zeros(len(ids), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for rows, columns, linked in blocks:
        if not linked.any():
            continue
        counts[rows.start:rows.start + linked.shape[0]] += linked.sum(axis=1)
        if a is not b or rows != columns:
            counts[shift + columns.start:shift + columns.start + linked.shape[1]] += linked.sum(axis=0)
        some_rows, some_columns = _block_stars(linked)
        left.append(rows.start + some_rows)
        right.append(shift + columns.start + some_columns)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    labels = _smallest_linked(np.concatenate(left), np.concatenate(right), rank)
    some = np.flatnonzero(counts)
    return pd.DataFrame({"vec_id": ids[some], "links": counts[some], "nearest": ids[order[labels[some]]]})


def _compare_codes(a: _Tile, b: _Tile, cosine: float) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The links that byte codes settle, and the vectors of either tile with a pair left open.
    Pairs between two such vectors are all left to :func:`_compare_open`."""
    open_a = np.zeros(len(a.ids), bool)
    open_b = open_a if a is b else np.zeros(len(b.ids), bool)
    blocks = []
    for rows, columns, linked, unsure in _sifted_blocks(a, b, cosine):
        open_a[rows] |= unsure.any(axis=1)
        open_b[columns] |= unsure.any(axis=0)
        blocks.append((rows, columns, linked))
    for rows, columns, linked in blocks:
        linked[np.ix_(open_a[rows], open_b[columns])] = False
    return _tally(a, b, blocks), a.ids[open_a], b.ids[open_b]


def _compare_open(pair: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """All links between the open vectors of two tiles, or of one; what the codes leave open is
    computed in double precision."""
    units, tiles = [], []
    for _, rows in pair.groupby("tile"):
        units.append(_unit_vectors(rows["embedding"]))
        tiles.append(_Tile(rows["vec_id"].to_numpy(np.int64), *_Tile.encode(units[-1])))

    def settled() -> Iterator[tuple[slice, slice, np.ndarray]]:
        for rows, columns, linked, unsure in _sifted_blocks(tiles[0], tiles[-1], cosine):
            left, right = np.nonzero(unsure)
            for at in range(0, len(left), 100_000):
                i, j = left[at:at + 100_000], right[at:at + 100_000]
                linked[i, j] = np.einsum("ij,ij->i", units[0][rows][i], units[-1][columns][j]) >= cosine
            yield rows, columns, linked

    return _tally(tiles[0], tiles[-1], settled())


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Per ``vec_id`` of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``, the
    number of others with at least that cosine, ``component_id``, the smallest ``vec_id`` links
    lead to, and ``kept``, whether that is its own.

    Vectors that are null, empty or zero, or hold a null or a number that is not finite, link
    with nothing, as do vectors of different lengths and rows without a ``vec_id``.  Of rows
    with the same ``vec_id`` the one with the smallest usable vector counts.
    """
    usable = (vectors.select(F.col("vec_id").cast("long"), "embedding")
              .where(F.col("vec_id").isNotNull()
                     & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
                     & F.exists("embedding", lambda x: x != 0)))
    tiles = max(1, -(-usable.count() // tile_vectors))
    single = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes, step, error = _Tile.encode(_unit_vectors(rows["embedding"]))
        return pd.DataFrame({"dimensions": [key[0]], "tile": [key[1]], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()],
                             "codes": [codes.tobytes()], "step": [step.tobytes()], "error": [error.tobytes()]})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        loaded = [_Tile(np.frombuffer(row.ids, "<i8"), np.frombuffer(row.codes, np.int8).reshape(-1, row.dimensions),
                        np.frombuffer(row.step, np.float32), np.frombuffer(row.error, np.float32))
                  for row in pair.sort_values("tile").itertuples()]
        first, second = int(pair["first"].iloc[0]), int(pair["second"].iloc[0])
        settled = pd.DataFrame(columns=["vec_id", "links", "nearest"], dtype="int64")
        left = right = np.empty(0, np.int64)
        if len(loaded) > 1 or first == second:  # otherwise the other tile of the pair has no vectors
            settled, left, right = _compare_codes(loaded[0], loaded[-1], cosine)
        sides = [(first, left)] if first == second else [(first, left), (second, right)]
        still_open = [pd.DataFrame({"vec_id": ids, "links": 0, "nearest": ids, "first": first, "second": second, "tile": tile})
                      for tile, ids in sides]
        return pd.concat([settled.assign(first=first, second=second, tile=-1), *still_open])

    packed = (single.withColumn("dimensions", F.size("embedding"))
              .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
              .groupBy("dimensions", "tile")
              .applyInPandas(gather, "dimensions int, tile int, ids binary, codes binary, step binary, error binary"))
    # Each tile goes to its pair with every other one; a pair's first tile meets its second.
    met = (packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
           .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other")))
    compared = cut(met.groupBy("dimensions", "first", "second").applyInPandas(
        compare, f"{_LINKS}, first int, second int, tile int"))
    still_open = compared.where("tile >= 0").select("vec_id", "first", "second", "tile")
    reopened = (still_open.join(single, "vec_id").withColumn("dimensions", F.size("embedding"))
                .groupBy("dimensions", "first", "second").applyInPandas(lambda pair: _compare_open(pair, cosine), _LINKS))
    links = cut(compared.where("tile < 0").select("vec_id", "links", "nearest").unionByName(reopened).repartition("vec_id"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "vec_id", "nearest").withColumnRenamed("node", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).distinct()
            .join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
