"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut where a space follows another character: no piece of a BPE model spans such a
cut, so every segment is encoded on its own and each distinct segment only once per batch.
All new segments of a batch lie in one flat numpy array of symbols. A round finds the best
pair of each segment, merges its occurrences at once and compacts the array, until no segment
has a pair left. Unknown characters become byte pieces. The result equals the library's own.

Null texts count as empty; an empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import small_batches

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
NO_PAIR = np.iinfo(np.int32).max
#: Segments a worker remembers between batches, to bound its memory.
REMEMBERED = 200_000
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class PieceModel:
    """A BPE model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normalizer = model.normalizer_spec
        if (
            model.trainer_spec.model_type != 2
            or not model.trainer_spec.byte_fallback
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.add_dummy_prefix
            or {p.type for p in model.pieces} & {4, 5}
        ):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        pieces = [(p.piece, p.type, p.score) for p in model.pieces]
        self.first_byte = next(i for i, (_, kind, _) in enumerate(pieces) if kind == BYTE)
        known = {piece: (i, score) for i, (piece, kind, score) in enumerate(pieces) if kind == NORMAL}
        self.bytes_of = [
            piece.replace(SPACE, " ").encode()
            if kind == NORMAL
            else bytes([i - self.first_byte])
            if kind == BYTE
            else model.trainer_spec.unk_surface.encode()
            if kind == UNKNOWN
            else b""
            for i, (piece, kind, _) in enumerate(pieces)
        ]
        self._pairs(known)

    def _pairs(self, known: dict[str, tuple[int, float]]) -> None:
        """Tables of the pairs that merge; the rank of a pair follows the score of its piece."""
        letters = sorted({c for piece in known for c in piece} - known.keys())
        symbols = {piece: i for piece, (i, _) in known.items()}
        spare = len(self.bytes_of)
        symbols |= {c: spare + i for i, c in enumerate(letters)}
        self.unknown = spare + len(letters)
        self.width = self.unknown + 1
        self.code_symbol = np.full(0x110000, self.unknown, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.code_symbol[ord(piece)] = i
        levels = {s: r for r, s in enumerate(sorted({score for _, score in known.values()}, reverse=True))}
        rows = [
            (symbols[piece[:cut]] * self.width + symbols[piece[cut:]], levels[score], i)
            for piece, (i, score) in known.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        ]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        self.pair_keys = table[:, 0].copy()
        self.pair_rank = table[:, 1].astype(np.int32)
        self.pair_piece = table[:, 2].astype(np.int32)
        self.longest = max(map(len, known), default=1)
        # A rank is settled if no merge with one of its pieces ranks as high or higher: then all of
        # its pairs can merge at once. The others merge only where they can't reach each other.
        made = np.full(self.width, NO_PAIR, np.int64)
        for side in (self.pair_keys // self.width, self.pair_keys % self.width):
            np.minimum.at(made, side, self.pair_rank)
        self.settled = np.ones(len(levels) + 1, bool)
        self.settled[self.pair_rank[made[self.pair_piece] <= self.pair_rank]] = False
        runs = [piece for piece in known if not piece.strip(SPACE)]
        self.run = max(map(len, runs), default=0) if len({known[p][1] for p in runs}) == 1 else 0
        self.run_piece = known[SPACE * self.run][0] if self.run else -1

    def _rank_pairs(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> None:
        """Set rank and piece at these places, for the pair that begins there."""
        rank[at] = NO_PAIR
        at = at[at < len(symbol) - 1]
        at = at[word[at] == word[at + 1]]
        keys = symbol[at].astype(np.int64) * self.width + symbol[at + 1]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[found] == keys
        at, found = at[known], found[known]
        rank[at], piece[at] = self.pair_rank[found], self.pair_piece[found]

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, packed."""
        if not segments:
            return []
        heads = [0] * len(segments)
        if self.run:  # spaces beyond twice the longest run of spaces are cut into longest runs
            for i, segment in enumerate(segments):
                if segment.startswith(SPACE * 3 * self.run):
                    spaces = len(segment) - len(segment.lstrip(SPACE))
                    heads[i] = spaces // self.run - 2
                    segments = segments if i and any(heads[:i]) else list(segments)
                    segments[i] = segment[heads[i] * self.run :]
        lengths = np.array([len(s) for s in segments])
        codes = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.code_symbol[codes]
        word = np.repeat(np.arange(len(segments)), lengths)
        start = np.arange(len(codes))
        done_at, done_symbol = [], []
        rank, piece = np.full(len(symbol), NO_PAIR, np.int32), np.zeros(len(symbol), np.int32)
        self._rank_pairs(np.arange(len(symbol)), symbol, word, rank, piece)
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(word)))
            if (best == NO_PAIR).any():
                live = np.repeat(best != NO_PAIR, size)
                done_at.append(start[~live])
                done_symbol.append(symbol[~live])
                symbol, word, start, rank, piece = (x[live] for x in (symbol, word, start, rank, piece))
                size, best = size[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbol):
                    break
            pick = self._apart(np.flatnonzero(rank == np.repeat(best, size)), rank, word, start)
            symbol[pick] = piece[pick]
            keep = np.ones(len(symbol), bool)
            keep[pick + 1] = False
            symbol, word, start, rank, piece = (x[keep] for x in (symbol, word, start, rank, piece))
            merged = pick - np.arange(len(pick))  # where they stand after the others have moved up
            self._rank_pairs(np.append(merged, merged[merged > 0] - 1), symbol, word, rank, piece)
        at = np.concatenate(done_at) if done_at else np.zeros(0, np.int64)
        order = np.argsort(at, kind="stable")
        at, found = at[order], np.concatenate(done_symbol)[order] if done_symbol else at
        return self._ids(at, found, codes, lengths, heads)

    def _apart(self, pick: np.ndarray, rank: np.ndarray, word: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The pairs among pick that merge in this round, leftmost first, without overlap."""
        same = np.append(False, word[pick[1:]] == word[pick[:-1]])
        near = same & np.append(False, start[pick[1:]] - start[pick[:-1]] <= 2 * self.longest)
        settled = self.settled[rank[pick]]
        # in a chain of overlapping pairs every second one merges
        linked = same & np.append(False, pick[1:] == pick[:-1] + 1)
        head = np.maximum.accumulate(np.where(linked, 0, np.arange(len(pick))))
        even = (np.arange(len(pick)) - head) % 2 == 0
        return pick[np.where(settled, even, ~near)]

    def _ids(
        self, at: np.ndarray, found: np.ndarray, codes: np.ndarray, lengths: np.ndarray, heads: list[int]
    ) -> list[bytes]:
        """Each segment's ids as packed integers; at holds the places of the symbols found."""
        count = np.ones(len(found), np.int64)
        if (strange := found >= len(self.bytes_of)).any():
            raw = [chr(code).encode("utf-8", "surrogatepass") for code in codes[at[strange]].tolist()]
            count[strange] = [len(r) for r in raw]
            found, strange = np.repeat(found, count), np.repeat(strange, count)
            found[strange] = self.first_byte + np.frombuffer(b"".join(raw), np.uint8)
        cuts = 4 * np.append(0, np.cumsum(count))[np.searchsorted(at, np.cumsum(lengths))]
        flat, run = found.astype(np.int32).tobytes(), np.int32(self.run_piece).tobytes()
        lows = [0, *cuts[:-1].tolist()]
        return [run * head + flat[low:high] for low, high, head in zip(lows, cuts.tolist(), heads, strict=True)]

    def encode(self, texts: list[str], known: dict[str, bytes] | None = None) -> Iterator[np.ndarray]:
        """The ids of each text. known: remembered segments, extended here."""
        known = {} if known is None else known
        cut = [SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        wanted = set().union(*cut)
        if len(known) + len(wanted) > REMEMBERED:
            known.clear()
        new = [s for s in wanted if s not in known]
        known.update(zip(new, self.encode_segments(new), strict=True))
        for segments in cut:
            yield np.frombuffer(b"".join(map(known.__getitem__, segments)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; every byte that is not UTF-8 becomes a replacement mark."""
        raw = b"".join(map(self.bytes_of.__getitem__, ids))
        if ids and not self.first_byte <= ids[0] < self.first_byte + 256:
            raw = raw.removeprefix(b" ")  # the space that encoding puts before a text
        return raw.decode("utf-8", "one_mark_per_byte")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """One model per worker process."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns keep, and: ids, the piece ids of the text; decoded, the text they stand for."""
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_path), {}
        for batch in small_batches(batches):
            ids = list(model.encode(batch.column("_text").to_pylist(), known))
            decoded = pa.array([model.decode(x.tolist()) for x in ids], pa.string())
            columns = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32())), decoded], [*keep, "ids", "decoded"])

    return rows.mapInArrow(run, f"{schema}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str, *, text: str = "text") -> DataFrame:
    """For each document its number of pieces and the SHA-256 of its ids and of its decoded text.

    The ids enter the digest as decimal numbers joined by commas. Encoding, decoding and hashing
    happen in one pass, so that ids and texts don't travel.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_path), {}
        decimal = list(map(str, range(len(model.bytes_of))))
        for batch in small_batches(batches):
            sizes, codes, texts = [], [], []
            for packed in model.encode(batch.column("_text").to_pylist(), known):
                ids = packed.tolist()
                sizes.append(len(ids))
                codes.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                texts.append(hashlib.sha256(model.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(codes, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
