"""Find benchmark passages in documents, also lightly edited ones.

Texts are compared without white space, ASCII punctuation and case.  Every
benchmark item is cut into overlapping pieces; a document is contaminated if a
region of it turns into a whole piece by few edits.  Long pieces allow for
more edits in one place, short ones find short quotes: wherever it starts, a
verbatim quote of 55 compared bytes (about eleven words) holds a whole piece.

By the q-gram lemma, ``e`` edits spoil at most ``e * GRAM`` of a piece's
substrings of length GRAM, so such a region shares all the others, at places whose
distance (the diagonal) shifts by ``e`` at most.  Shared substrings are therefore
counted in overlapping bands of diagonals, first for the item and then for its pieces;
only bands that reach the lemma's count are aligned.  Neighbouring shared substrings form one
stretch, of which only the ends are looked up, so that repetitive texts (padding, rows of equal letters)
cost what their length says, not its product with the item's.

Documents stay where they are: each task compares its texts with one block of
the benchmark, whose size is fixed, and a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.words import mix64, slices, spread, utf8_bytes
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

GRAM = 8
PIECES = ((100, 25), (48, 8))  # length and stride: a quote of length + stride - 1 bytes holds a whole piece
LEAST = 24  # default of the shortest item to look for: shorter ones are everyday phrases, not evidence
EDITS = 0.08  # of a piece's length
BLOCK_BYTES = 1 << 20
COUNTED_AT_ONCE = 1 << 20
FOUND = "doc_id long, item_id long, edits int, start long, end long"


def case_folds() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters beyond ASCII that differ in case: each code point's row (0: none), and the rows' UTF-8 bytes and lengths."""
    folds = {c: chr(c).casefold().encode() for c in range(128, 0x1F000)
             if not 0xD800 <= c < 0xE000 and chr(c).casefold() != chr(c)}
    row = np.zeros(1 << 21, np.int16)
    row[list(folds)] = np.arange(1, len(folds) + 1)
    lengths = np.array([0, *map(len, folds.values())])
    padded = b"".join(f.ljust(lengths.max(), b"\0") for f in (b"", *folds.values()))
    return row, np.frombuffer(padded, np.uint8).reshape(len(lengths), -1), lengths


def fold_case(data: np.ndarray, case: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes without case, and for each the place it comes from: its own, or its character's first byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    row, folds, lengths = case
    at = np.flatnonzero(data >= 0xC2)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code = data[at].astype(np.int64) & (0x7F >> size)
    for k in (1, 2, 3):
        following = data[np.minimum(at + k, len(data) - 1)] & 0x3F
        code = np.where(size > k, (code << 6) | following, code)
    changed = np.flatnonzero(row[code])
    at, size, fold = at[changed], size[changed], row[code[changed]]
    times = np.ones(len(data), np.int64)
    for k in (1, 2, 3):
        times[np.minimum(at + k, len(data) - 1)[size > k]] = 0
    times[at] = lengths[fold]
    places = np.repeat(np.arange(len(data)), times)
    folded = table[data[places]]
    start = (np.cumsum(times) - times)[at]
    for k in range(folds.shape[1]):
        longer = lengths[fold] > k
        folded[start[longer] + k] = folds[fold[longer], k]
    return folded, places


def compared_bytes(texts: pa.Array, case: tuple[np.ndarray, np.ndarray, np.ndarray]
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that count, each one's place in the column's text, and where each text starts among them."""
    data, bounds = utf8_bytes(texts)
    folded, places = fold_case(data, case)
    counts = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])[folded]
    places = places[counts]
    return folded[counts], places, np.searchsorted(places, bounds)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Every substring of GRAM (8) bytes as a mixed 64-bit number."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    return mix64(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)).view(np.uint64).ravel())


def least_edits(piece: np.ndarray, region: np.ndarray, limit: int) -> tuple[int, int] | None:
    """Fewest edits that turn some part of ``region`` into ``piece``, and where that part ends.

    None if it takes more than ``limit``.  The region is only as wide as the
    band of diagonals, so the table of partial alignments is narrow.
    """
    exact = region.tobytes().find(piece.tobytes())
    if exact >= 0:
        return 0, exact + len(piece)
    width = len(region) - len(piece) + 1 + 2 * limit
    columns = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)  # the part may start anywhere
    for i, byte in enumerate(piece.tolist()):
        lo, hi = max(0, i - limit), min(len(region), i + width)
        new = np.full(len(region) + 1, limit + 1, np.int64)
        step = np.minimum(row[lo:hi] + (region[lo:hi] != byte), row[lo + 1:hi + 1] + 1)
        new[lo + 1:hi + 1] = np.minimum.accumulate(step - columns[lo:hi]) + columns[lo:hi]
        if lo == 0:
            new[0] = i + 1
        row = np.minimum(new, limit + 1)
        if row.min() > limit:
            return None
    end = int(row.argmin())
    return int(row[end]), end


def cut_pieces(starts: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of PIECES, where the pieces of all items begin and end; an item shorter than the longest is one piece."""
    kinds = []
    for size, stride in PIECES:
        spans = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= max(least, GRAM) and (b - a > size or size == PIECES[0][0]):
                last = max(a, b - size)
                spans += [(c, min(b, c + size)) for c in (*range(a, last, stride), last)]
        kinds.append(tuple(np.array(spans, np.int64).reshape(-1, 2).T))
    return kinds


def whole_grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of every substring within one text, and the bytes before and after it (256 beyond the text's ends)."""
    hashes = gram_hashes(data)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(owner[:len(hashes)] == owner[len(owner) - len(hashes):])
    around = np.full(len(data) + 2, 256, np.int64)
    around[1:-1] = data
    before, after = around[at], around[at + GRAM + 1]
    before[np.isin(at, starts)] = 256
    after[np.isin(at + GRAM, starts)] = 256
    return hashes[at], at, before, after


class Quotes:
    """The substrings of a block of benchmark items, in order of their hash and of a neighbouring byte."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        hashes, place, before, after = whole_grams(data, starts)
        self.size = len(data)
        self.grams, number = np.unique(hashes, return_inverse=True)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.grams >> np.uint64(44)] = True
        self.sides = []
        for side in (before, after):
            # An item's end equals no text's end: the stretch stops there.
            key = number * 258 + np.where(side == 256, 257, side)
            order = np.argsort(key, kind="stable")
            self.sides.append((key[order], place[order]))

    def stretches(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the texts and the items share neighbouring substrings: first place in both, and how many."""
        hashes, at, before, after = whole_grams(data, starts)
        known = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        number = np.searchsorted(self.grams, hashes[known])
        same = number < len(self.grams)
        same[same] = self.grams[number[same]] == hashes[known[same]]
        known, number = known[same], number[same]
        ends = []
        for (keys, places), side in zip(self.sides, (before, after)):
            # A stretch begins (ends) where the bytes before (after) two equal substrings differ.
            cuts = [np.searchsorted(keys, number * 258 + k) for k in (0, side[known], side[known] + 1, 258)]
            found = [spread(at[known], cuts[0], cuts[1]), spread(at[known], cuts[2], cuts[3])]
            text, spot = np.concatenate([f[0] for f in found]), places[np.concatenate([f[1] for f in found])]
            order = np.lexsort((text, text - spot))
            ends.append((text[order], spot[order]))
        (text, spot), (last, _) = ends
        return text, spot, last - text + 1


def _search(items: list[tuple[int, str]], least: int):
    texts = pa.array([t for _, t in items], pa.string())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        case = case_folds()
        quoted, _, item_starts = compared_bytes(texts, case)
        quotes, kinds = Quotes(quoted, item_starts), cut_pieces(item_starts, least)
        first, last = (np.concatenate(x) for x in zip(*kinds))
        length = last - first
        budget = np.floor(length * EDITS).astype(np.int64)
        needed = length - GRAM + 1 - GRAM * budget
        band = int(2 * (budget.max(initial=0) + 1))

        def exact(text: np.ndarray, spot: np.ndarray, n: np.ndarray, pair: np.ndarray) -> dict[int, tuple[int, int, int, int]]:
            """For each pair of text and item with a whole piece in one stretch: kind, 0 edits, first byte and end."""
            best: dict[int, tuple[int, int, int, int]] = {}
            for kind, (begin, end) in enumerate(kinds):
                piece = np.searchsorted(begin, spot)
                inside = np.flatnonzero(piece < len(begin))
                inside = inside[end[piece[inside]] <= spot[inside] + n[inside] + GRAM - 1]
                start = text[inside] + begin[piece[inside]] - spot[inside]
                order = np.lexsort((start, pair[inside]))
                _, one = np.unique(pair[inside][order], return_index=True)
                for i in order[one].tolist():
                    size = int(end[piece[inside[i]]] - begin[piece[inside[i]]])
                    best.setdefault(int(pair[inside[i]]), (kind, 0, int(start[i]), int(start[i]) + size))
            return best

        def regions(text: np.ndarray, spot: np.ndarray, n: np.ndarray, pair: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
            """(pair, piece, first byte, end) of every region that shares enough substrings with a piece."""
            found = [(np.zeros(0, np.int64),) * 4]
            for shift in (0, band // 2):
                diagonal = (text - spot + quotes.size + shift) // band
                groups, group = np.unique(pair << 32 | diagonal, return_inverse=True)
                close = np.flatnonzero(np.bincount(group, n)[group] >= needed.min(initial=1 << 40)) if len(group) else group
                close = close[np.argsort(group[close], kind="stable")]
                before = 0
                for begin, end in kinds:
                    low = np.searchsorted(end - GRAM + 1, spot[close], side="right")
                    high = np.searchsorted(begin, spot[close] + n[close])
                    # Counted in portions of whole bands, so that memory stays level.
                    portion = np.cumsum(np.maximum(high - low, 0)) // COUNTED_AT_ONCE
                    turn = np.flatnonzero(np.diff(group[close], prepend=-1))
                    cuts = turn[np.flatnonzero(np.diff(portion[turn], prepend=-1))].tolist() if len(turn) else []
                    for a, b in zip(cuts, [*cuts[1:], len(close)]):
                        which, piece = spread(close[a:b], low[a:b], high[a:b])
                        shared = np.minimum(end[piece] - GRAM + 1, spot[which] + n[which]) - np.maximum(begin[piece], spot[which])
                        keys, key = np.unique(piece << 32 | group[which], return_inverse=True)
                        enough = keys[np.bincount(key, shared) >= needed[(keys >> 32) + before]] if len(keys) else keys
                        p, place = (enough >> 32) + before, groups[enough & ((1 << 32) - 1)]
                        start = (place & ((1 << 32) - 1)) * band - shift - quotes.size + first[p]
                        found.append((place >> 32, p, start - budget[p], start + band + length[p] + budget[p]))
                    before += len(begin)
            pair, piece, start, end = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((start, piece, pair))
            held = None
            for region in zip(*(x[order].tolist() for x in (pair, piece, start, end))):
                if held and held[:2] == region[:2] and region[2] <= held[3]:
                    held = (*held[:3], max(held[3], region[3]))  # regions that touch are aligned once
                    continue
                if held:
                    yield held
                held = region
            if held:
                yield held

        for batch in batches:
            for part in slices(batch, "text"):
                data, places, starts = compared_bytes(part.column("text"), case)
                if len(first) == 0 or len(data) < GRAM:
                    continue
                text, spot, n = quotes.stretches(data, starts)
                pair = ((np.searchsorted(starts, text, side="right") - 1) * len(items)
                        + np.searchsorted(item_starts, spot, side="right") - 1)
                best = exact(text, spot, n, pair)
                rest = np.flatnonzero(~np.isin(pair, list(best)))
                for pair, p, a, b in regions(text[rest], spot[rest], n[rest], pair[rest]):
                    t, kind = pair // len(items), int(p >= len(kinds[0][0]))
                    a, b = max(a, int(starts[t])), min(b, int(starts[t + 1]))
                    if b - a < length[p] - budget[p] or best.get(pair, (kind,))[0] < kind:
                        continue  # too short, or a longer piece is there
                    found = least_edits(quoted[first[p]:last[p]], data[a:b], int(budget[p]))
                    if found:
                        end = a + found[1]
                        span = (kind, found[0], max(a, end - int(length[p])), end)
                        best[pair] = min(best.get(pair, span), span)
                source, begin = utf8_bytes(part.column("text"))
                edges = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))  # where characters start
                ids, rows = part.column("doc_id").to_pylist(), []
                for pair, (_, edits, start, end) in best.items():
                    t = pair // len(items)
                    start = edges[np.searchsorted(edges, places[start], side="right") - 1] - begin[t]
                    end = edges[np.searchsorted(edges, places[end - 1], side="right")] - begin[t]
                    rows.append((ids[t], items[pair % len(items)][0], edits, int(start), int(end)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "edits", "start", "end"])
    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, least: int = LEAST) -> DataFrame:
    """One row per document and benchmark item of which it holds a piece: doc_id, item_id, edits, start, end.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; null and
    empty texts match nothing, nor do items below ``least`` compared bytes (GRAM at least).  The best
    match is given (an exact one before an edited one, a long piece before a short one, then the fewest edits),
    with its byte range in the document's UTF-8 text.  Documents without a match have no row.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = documents.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            texts = documents.select("doc_id", "text")
            found = found.union(texts.mapInArrow(_search([(r["item_id"], r["text"]) for r in part], least), FOUND))
    return found


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; rows without a doc_id are kept."""
    found = materialize(find_passages(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"),
                         spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
