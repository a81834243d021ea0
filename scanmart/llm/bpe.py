"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut into pieces (words with their leading space, numbers, punctuation runs, white
space) and each piece is merged on its own. For a short piece two contiguous arrays hold the
parts and the ranks of adjacent pairs: the lowest rank is found by scanning, its boundary is
deleted and the neighbouring ranks are looked up again. These steps run for many pieces at once,
as rows of one matrix. A long piece (without white space for more than SHORT_PIECE bytes) uses a
heap over linked parts instead, since scanning would take time with the square of its length.
Words repeat, so every Python worker keeps a bounded table of the words that it has encoded.

The vocabulary is a tokenizer file in JSON (byte-level BPE). Token ids travel as binary columns
of little-endian unsigned 32-bit integers, the layout of token files; a null text counts as
empty and has no ids. Strings of added tokens (such as an end-of-text mark) inside a text become
those tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.llm.texts import Texts, chunks, hash_spans, hash_words, map_batches

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT_PIECE = 128  # parts up to which scanning beats a heap
CACHED_WORDS = 200_000
ROWS = 500  # texts that are encoded and handed on together, which bounds a task's memory
BATCH_BYTES = 1 << 20  # text whose new words are merged together

_NO_MERGE = 1 << 62
_ID = (1 << 32) - 1


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Slices of a pool, chosen by number, end to end."""
    sizes = lengths[which]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(starts[which] - ends + sizes, sizes)]


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items()}
        self.byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((vocab[left], vocab[right]), rank << 32 | vocab[left + right])
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens |= {i: t.encode() for t, i in self.added.items()}
        # All tokens end to end, for decoding by array operations.
        lengths = [len(tokens.get(i, b"")) for i in range(max(tokens) + 1)]
        self._lengths = np.array(lengths)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._pool = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(lengths))), dtype=np.uint8)
        pairs = sorted((left << 32 | right, merge) for (left, right), merge in self.merges.items())
        self._pairs, self._pair_merges = (np.array(column, dtype=np.int64) for column in zip(*pairs))
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        spaces = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
        self._alone = "|".join([spaces, *map(re.escape, self.added)])
        self._words: dict[int, bytes] = {}  # ids of words by hash

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return self.encode_column(pa.array([text]))[0]

    def encode_column(self, column: pa.Array) -> list[bytes]:
        """Ids of each text of an Arrow column; null counts as ''."""
        column = pc.fill_null(column, "")
        alone = pc.match_substring_regex(column, self._alone).to_numpy(zero_copy_only=False)
        texts = pc.if_else(pa.array(alone), "", column)
        ids = [row for chunk in chunks(texts, BATCH_BYTES) for row in self._encode_chunk(chunk)]
        for row in np.flatnonzero(alone):
            ids[row] = self._encode_alone(column[row].as_py())
        return ids

    def token(self, number: int) -> bytes:
        """Bytes of one token id."""
        return self._pool[self._starts[number]: self._starts[number] + self._lengths[number]].tobytes()

    def _encode_chunk(self, texts: Texts) -> list[bytes]:
        """Encode texts word by word, each word with the white space before it."""
        words = hash_words(texts)
        # The white space that ends a text is one more span.
        last = np.searchsorted(words.ends, texts.offsets[1:], side="right")
        reached = np.where(last > 0, words.ends[np.maximum(last, 1) - 1] if len(words.ends) else 0, 0)
        reached = np.maximum(reached, texts.offsets[:-1])
        tails = texts.offsets[1:][reached < texts.offsets[1:]]
        ends = np.sort(np.concatenate([words.ends, tails]))
        if not len(ends):
            return [b""] * len(texts)
        starts = np.concatenate([[0], ends[:-1]])
        hashes, first, which = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self._words) > CACHED_WORDS:
            self._words = {}
        new = [i for i, key in enumerate(keys) if key not in self._words]
        spans, data = first[new], texts.data.tobytes()
        self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
        found = list(map(self._words.__getitem__, keys))
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        ids = _gather(np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(sizes) - sizes, sizes, which)
        cuts = np.concatenate([[0], np.cumsum(sizes[which])])[np.searchsorted(ends, texts.offsets, side="right")]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _encode_alone(self, text: str) -> bytes:
        """Encode a text with added tokens or with white space beyond ASCII as a whole."""
        ids = []
        for part in self._added.split(text):
            if part in self.added:
                ids.append(self.added[part].to_bytes(4, "little"))
            elif part:
                ids.append(self._merge_pieces([p.encode() for p in PIECES.findall(part)])[0].astype("<u4").tobytes())
        return b"".join(ids)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        """Encode words, each with the white space before it, and keep their ids."""
        pieces = [PIECES.findall(word) for word in words]
        if pieces:
            ids, ends = self._merge_pieces([p.encode() for word in pieces for p in word])
            data, stops = ids.astype("<u4").tobytes(), 4 * ends[np.cumsum([len(word) for word in pieces]) - 1]
            self._words.update((k, data[a:b]) for k, a, b in zip(keys, [0, *stops[:-1].tolist()], stops.tolist()))

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, dtype="<u4")
        return _gather(self._pool, self._starts, self._lengths, numbers).tobytes().decode("utf-8", errors="replace")

    def _merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and where each piece's ids end."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        begins, counts, merged = np.cumsum(sizes) - sizes, np.zeros(len(pieces), dtype=np.int64), []
        byte_ids, shorter = np.array(self.byte_ids), 0
        for width in (4, 8, 12, 16, 24, 48, SHORT_PIECE):
            rows = np.flatnonzero((sizes > shorter) & (sizes <= width))
            shorter = width
            if len(rows):
                columns = np.arange(width)
                at = np.minimum(begins[rows, None] + columns, len(data) - 1)
                parts = np.where(columns < sizes[rows, None], byte_ids[data[at]], -1)
                parts = self._merge_short(parts)
                counts[rows] = (parts >= 0).sum(axis=1)
                merged.append((rows, parts))
        for row in np.flatnonzero(sizes > SHORT_PIECE):
            parts = np.array([self._merge_linked([self.byte_ids[b] for b in pieces[row]])])
            counts[row] = parts.size
            merged.append((np.array([row]), parts))
        ends = np.cumsum(counts)
        ids = np.empty(int(ends[-1]), dtype=np.int64)
        for rows, parts in merged:
            at = (ends - counts)[rows, None] + np.arange(parts.shape[1])
            ids[at[parts >= 0]] = parts[parts >= 0]
        return ids, ends

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair of adjacent parts, _NO_MERGE where there is none."""
        pairs = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (right >= 0), self._pair_merges[at], _NO_MERGE)

    def _merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge every row of parts (padded with -1) by its array of adjacent ranks."""
        done, width = parts.copy(), parts.shape[1]
        ranks = np.full(parts.shape, _NO_MERGE)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        active, columns = np.arange(len(parts)), np.arange(width)
        while len(active):
            at = ranks.argmin(axis=1)
            rows = np.arange(len(active))
            lowest = ranks[rows, at]
            over = lowest == _NO_MERGE
            if over.any():
                done[active[over]] = parts[over]
                active, parts, ranks, at, lowest = (x[~over] for x in (active, parts, ranks, at, lowest))
                rows = np.arange(len(active))
            if not len(active):
                break
            # Delete the boundary: what lies right of it moves one place to the left.
            moved = columns > at[:, None]
            parts[:, :-1] = np.where(moved[:, :-1], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            parts[:, -1], ranks[:, -1] = -1, _NO_MERGE
            parts[rows, at] = lowest & _ID
            following = np.where(at + 1 < width, parts[rows, np.minimum(at + 1, width - 1)], -1)
            ranks[rows, at] = self._ranks(parts[rows, at], following)
            inner = rows[at > 0]
            before = at[inner] - 1
            ranks[inner, before] = self._ranks(parts[inner, before], parts[inner, before + 1])
        return done

    def _merge_linked(self, parts: list[int]) -> list[int]:
        rank_of, size = self.merges.get, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(m, i) for i, pair in enumerate(zip(parts, parts[1:])) if (m := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            merge, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right >= size or rank_of((parts[at], parts[right])) != merge:
                continue  # one of the two parts has changed since
            parts[at], parts[right], after[at] = merge & _ID, -1, after[right]
            if after[at] < size:
                before[after[at]] = at
                if (m := rank_of((parts[at], parts[after[at]]))) is not None:
                    heapq.heappush(heap, (m, at))
            if before[at] >= 0 and (m := rank_of((parts[before[at]], parts[at]))) is not None:
                heapq.heappush(heap, (m, before[at]))
        return [p for p in parts if p >= 0]


_ENCODERS: dict[str, Encoder] = {}


class SharedEncoder:
    """A tokenizer file read once by the driver; each Python worker builds one encoder of it."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            text = file.read()
        self.key = hashlib.sha256(text.encode()).hexdigest()
        self.text = spark.sparkContext.broadcast(text)

    def get(self) -> Encoder:
        if self.key not in _ENCODERS:
            _ENCODERS[self.key] = Encoder(self.text.value)
        return _ENCODERS[self.key]


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids binary), one row per input row."""
    shared = SharedEncoder(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = shared.get()
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            ids = pa.array(encoder.encode_column(part.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    rows = docs.select(id_col, text_col)
    return map_batches(rows, encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_tokens(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add the text of every row's token ids as column ``decoded`` (null ids give '')."""
    shared = SharedEncoder(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        encoder = shared.get()
        return pa.array((encoder.decode(row.as_py() or b"") for row in ids), pa.string())

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def run_token_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again; return counts and digests of both.

    n_tokens: number of ids; ids_sha256: digest of the ids as little-endian unsigned 32-bit
    integers; decoded_sha256: digest of the decoded text in UTF-8, equal to that of the original
    when the round trip is exact.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    tokenizer = default_tokenizer()
    decoded = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
