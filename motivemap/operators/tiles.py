"""Co-partition packed vectors by cell, splitting large cells into tiles to bound task memory.

Vectors are shuffled as packed batches: rows with a ``cell`` and up to a few thousand records
serialized into one binary value.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.joins import MAX_BROADCAST_ROWS, shuffle_partitions

TILE_ROWS = 32_768
PACKED_BATCH_SCHEMA = "cell bigint, size bigint, first_id bigint, data binary"

TileFunction = Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]

_PACKED_BATCHES_PER_TILE = 8
_SLICE_BYTES = 2**22
_BATCH_BYTES = 2**23
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TILE_KEYS = ("cell", "block", "party")
_OWN_BLOCK = "pmod(xxhash64(first_id), blocks)"
_EVERY_BLOCK = "explode(sequence(0, blocks - 1))"
_OWN_PARTY = "pmod(hash(first_id), parties)"
_EVERY_PARTY = "explode(sequence(0, parties - 1))"


@dataclass(frozen=True)
class VectorPacker:
    """Packs and shuffles records of an ``id``, a ``vector``, a search ``radius`` and a ``depth``.

    A record's ``origin`` identifies where its results are merged. ``max_rows`` is an upper bound
    on the number of candidates or queries in any cell.
    """

    width: int
    element: type
    tile_rows: int = TILE_ROWS
    max_rows: float = np.inf

    def records(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Build a structured array of records, with radius and depth initialized to 0."""
        records = np.zeros(len(ids), self._record)
        records["id"], records["vector"] = ids, vectors
        return records

    def pack(
        self, cell: int, records: np.ndarray, no_split: bool = False
    ) -> pa.RecordBatch:
        """Serialize non-empty ``records`` into packed batches.

        With ``no_split``, emit a single batch, which is never split across tiles.
        """
        chunks = np.array_split(
            records, 1 if no_split else -(-len(records) // self._parcel_rows)
        )
        return pa.record_batch(
            {
                "cell": np.full(len(chunks), cell),
                "size": [1 if no_split else len(chunk) for chunk in chunks],
                "first_id": [chunk["id"][0] for chunk in chunks],
                "data": [chunk.tobytes() for chunk in chunks],
            }
        )

    def unpack(self, data: Iterable[bytes]) -> np.ndarray:
        """Deserialize packed batch payloads into one array of records."""
        return np.frombuffer(bytearray().join(data), self._record)

    def meet(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        tile_fn: TileFunction,
        max_cells: int,
        schema: str = PACKED_BATCH_SCHEMA,
        probe_all_blocks: bool = True,
    ) -> DataFrame:
        """Co-partition both inputs by cell and apply ``tile_fn(cell, queries, candidates)``.

        A cell's candidates are split into blocks and its queries into groups (the ``party``
        column), each of about ``tile_rows``. Each pair of a query group and a block is a tile,
        processed by one task. A query probes every block if ``probe_all_blocks`` is set, and
        otherwise just one. A block may be empty.
        """
        grid = self._grid(candidates, queries, max_cells, probe_all_blocks)
        query_block_expr = _EVERY_BLOCK if probe_all_blocks else _OWN_BLOCK
        n_tasks = shuffle_partitions(candidates.sparkSession)
        if grid is None:
            n_tasks = min(n_tasks, max_cells)
        # Tiles are few and expensive, so assign them to partitions round-robin rather than by hash.
        partition_id = F.expr(f"int(pmod(cell + block * parties + party, {n_tasks}))")
        return (
            _assign_to_tiles(candidates, grid, _OWN_BLOCK, _EVERY_PARTY, visit=False)
            .union(
                _assign_to_tiles(
                    queries, grid, query_block_expr, _OWN_PARTY, visit=True
                )
            )
            .repartitionById(n_tasks, partition_id)
            .sortWithinPartitions(*_TILE_KEYS, "is_visitor", "first_id")
            .mapInArrow(partial(self._run_tiles, tile_fn), schema)
        )

    def _grid(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        max_cells: int,
        probe_all_blocks: bool,
    ) -> DataFrame | None:
        """Count the candidate ``blocks`` and query groups (``parties``) that each cell needs.

        Return None if every cell is guaranteed to fit in one tile.
        """
        if self.max_rows < self.tile_rows:
            return None
        sizes = candidates.selectExpr("cell", "size AS hosts", "0 AS guests").union(
            queries.selectExpr("cell", "0", "size")
        )
        grid = sizes.groupBy("cell").agg(
            F.expr(f"sum(hosts) div {self.tile_rows} + 1 AS blocks"),
            F.expr(f"sum(guests) div {self.tile_rows} AS loads"),
        )
        query_groups_expr = "loads" if probe_all_blocks else "loads div blocks"
        grid = grid.selectExpr("cell", "blocks", f"{query_groups_expr} + 1 AS parties")
        return F.broadcast(grid) if max_cells <= MAX_BROADCAST_ROWS else grid

    @property
    def _record(self) -> np.dtype:
        scalar_fields = [
            ("id", np.int64),
            ("radius", np.float64),
            ("depth", np.float64),
        ]
        vector_field = ("vector", self.element, (self.width,))
        return np.dtype(
            [*scalar_fields, ("origin", np.int64), vector_field], align=True
        )

    @property
    def _parcel_rows(self) -> int:
        return max(min(self.tile_rows, TILE_ROWS) // _PACKED_BATCHES_PER_TILE, 1)

    def _run_tiles(
        self, tile_fn: TileFunction, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Load each tile's candidates, then stream its queries through ``tile_fn`` in chunks."""
        for (cell, *_), tile in groupby(
            iter_packed_batches(batches), itemgetter(*_TILE_KEYS)
        ):
            candidates = self.unpack([])
            for is_query, packed_batches in groupby(tile, itemgetter("is_visitor")):
                if not is_query:
                    candidates = self.unpack(batch["data"] for batch in packed_batches)
                    continue
                for query_chunk in self._portions(packed_batches):
                    yield from tile_fn(cell, query_chunk, candidates)

    def _portions(self, packed_batches: Iterable[dict]) -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        target_rows = min(4 * self._parcel_rows, _SLICE_BYTES // self._record.itemsize)
        for batch in packed_batches:
            buffer.append(batch["data"])
            n_buffered += batch["size"]
            if n_buffered >= max(target_rows, self._parcel_rows):
                yield self.unpack(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield self.unpack(buffer)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's row limit per batch is ineffective when each row holds thousands of vectors.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def iter_packed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dicts, copying only a few megabytes at a time."""
    for batch in batches:
        step = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def _assign_to_tiles(
    packed_df: DataFrame,
    grid: DataFrame | None,
    block_expr: str,
    group_expr: str,
    visit: bool,
) -> DataFrame:
    if grid is None:
        with_grid = packed_df.selectExpr("*", "1 AS blocks", "1 AS parties")
    else:
        with_grid = packed_df.join(grid, "cell", "left").fillna(
            1, ["blocks", "parties"]
        )
    return with_grid.selectExpr("*", f"{block_expr} AS block").selectExpr(
        "*", f"{group_expr} AS party", f"{visit} AS is_visitor"
    )
