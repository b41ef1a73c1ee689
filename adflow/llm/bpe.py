"""Byte-level BPE: texts to token ids and back.

Token ids come from the ``tokenizers`` library, which works on text: each
byte of a text is first mapped to a printable character, and the vocabulary is
written in those characters.  A text is cut into pieces by the vocabulary's
split pattern, and every piece is encoded alone.  Pieces repeat far more often
than texts do, so a task remembers the ids of the pieces it has seen.

Decoding joins the bytes of all tokens before reading them as UTF-8.  A
character whose bytes were split between tokens is therefore whole again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table
from adflow.llm.words import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and numbers of late Unicode versions, as hexadecimal code points.  The
# regex library knows them; tiktoken splits texts as if they were symbols.
LATE_CHARACTERS = """
    0558 058b-058c 088f 0c5c 0cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
    10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11df1 16ea0-16eb8 16ebb-16ed3 16ff2-16ff3 187f8-187ff
    18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81
    1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f
    2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
    11de0-11de9 1246f 12475-1247f 12550-12686 16ff4-16ff6
"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces a task remembers before it starts afresh, and the longest kept.
KNOWN_PIECES = 300_000
KNOWN_PIECE_CHARS = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


def late_characters() -> str:
    """The late letters and numbers as the inside of a character class."""
    ranges = [[chr(int(code, 16)) for code in codes.split("-")] for codes in LATE_CHARACTERS.split()]
    return "".join("-".join(ends) for ends in ranges)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 token, space, id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """A byte-level BPE vocabulary with its encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shown = byte_characters()

        def visible(token: bytes) -> str:
            return "".join(shown[byte] for byte in token)

        # A token can arise from any two tokens that join to it.  The split
        # with the longer left part goes first, as merging runs from the left.
        merges = [
            (visible(token[:cut]), visible(token[cut:]))
            for token in sorted(ranks, key=ranks.get)
            for cut in range(len(token) - 1, 0, -1)
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        model = models.BPE(vocab={visible(token): rank for token, rank in ranks.items()}, merges=merges)
        self._tokenizer = Tokenizer(model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._split = regex.compile(SPLIT_PATTERN)
        # The same pattern with late characters taken out of its classes; slower, so only for texts that hold one.
        late = late_characters()
        self._late = re.compile(f"[{late}]")
        self._split_late = regex.compile(
            SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]+", rf"(?:[^\s\p{{L}}\p{{N}}]|[{late}])+")
            .replace(r" ?\p{L}+", rf" ?(?:(?![{late}])\p{{L}})+")
            .replace(r" ?\p{N}+", rf" ?(?:(?![{late}])\p{{N}})+")
        )
        self._known: dict[str, bytes] = {}
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.token_lengths = np.array([len(token) for token in self.token_bytes], np.int64)

    def pieces(self, text: str) -> list[str]:
        """A text cut by the split pattern."""
        late = not text.isascii() and self._late.search(text)
        return (self._split_late if late else self._split).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > KNOWN_PIECES:
            self._known.clear()
        pieces = [self.pieces(text) for text in texts]
        known = self._known
        new = list({piece for found in pieces for piece in found if piece not in known})
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {piece: np.array(item.ids, "<u4").tobytes() for piece, item in zip(new, encoded)}
        known.update(fresh)
        result = [b"".join([known[piece] for piece in found]) for found in pieces]
        for piece in new:
            if len(piece) > KNOWN_PIECE_CHARS:
                del known[piece]
        return result

    def decode(self, packed: bytes) -> bytes:
        """The UTF-8 bytes that packed ids stand for."""
        table = self.token_bytes
        return b"".join([table[token] for token in np.frombuffer(packed, "<u4").tolist()])

    def offsets(self, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character split between tokens belongs to each token that holds one
        of its bytes.
        """
        ends = np.cumsum(self.token_lengths[np.frombuffer(packed, "<u4")])
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        data = np.frombuffer(self.decode(packed), np.uint8)
        leading = np.cumsum((data & 0xC0) != 0x80) if len(data) else np.zeros(0, np.int64)
        return leading[starts] - 1, leading[ends - 1]


@lru_cache(maxsize=2)
def _vocabulary(tokens: tuple[bytes, ...]) -> ByteBpe:
    return ByteBpe({token: rank for rank, token in enumerate(tokens) if token})


def _shared_ranks(spark: SparkSession, ranks_path: str):
    """The vocabulary, read once and sent to every executor (a few MB)."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return spark.sparkContext.broadcast(tuple(tokens))


def encode(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False
) -> DataFrame:
    """Encode every text; one row per document, in packed form.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``: little-endian unsigned
    32-bit integers, the layout of token files.  With ``offsets``, arrays
    ``starts`` and ``ends`` give each token's character range.  A null text
    counts as empty and has no tokens.  Repeated rows give repeated results.
    """
    shared = _shared_ranks(docs.sparkSession, ranks_path)
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, token_ids binary"
    if offsets:
        schema += ", starts array<bigint>, ends array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in text_slices(batches):
            ids = vocabulary.encode([text or "" for text in batch.column("text").to_pylist()])
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(packed) // 4 for packed in ids], pa.int64()),
                "token_ids": pa.array(ids, pa.binary()),
            }
            if offsets:
                ranges = [vocabulary.offsets(packed) for packed in ids]
                columns["starts"] = pa.array([first for first, _ in ranges], pa.list_(pa.int64()))
                columns["ends"] = pa.array([last for _, last in ranges], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``text_bytes``, the UTF-8 bytes that each row's ``token_ids`` stand for.

    Null ids count as none and give no bytes.
    """
    shared = _shared_ranks(tokens.sparkSession, ranks_path)
    source = tokens.select("doc_id", "n_tokens", "token_ids")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in text_slices(batches, "token_ids"):
            decoded = [vocabulary.decode(packed or b"") for packed in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "text_bytes"]
            )

    return source.mapInArrow(run, f"doc_id {id_type}, n_tokens bigint, token_ids binary, text_bytes binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
