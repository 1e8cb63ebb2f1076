"""Byte-level BPE: encode texts to token ids with the ``tokenizers`` library, and back.

A rank file (one ``base64-token rank`` line per token) defines the vocabulary. Texts are cut
by the vocabulary's split pattern; each distinct piece of a batch is encoded once, and the
ids of all texts are then put together by array indexing. Decoding reverses the
byte-to-character table, joins the bytes of all tokens and only then reads them as UTF-8, so
characters split between tokens come back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm.arrow import add_columns
from strata.session import read_table

#: What is encoded separately: contractions, words, numbers, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Distinct pieces a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Pieces given to the tokenizer at once; its results take far more memory than the ids.
TOGETHER = 10_000
#: Characters of a text that are cut into pieces at once, and tokens that are hashed at once.
WINDOW = 1 << 20


@lru_cache
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary: visible Latin-1
    characters stand for themselves, the rest for characters from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, as bytes, with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """A serialized tokenizer with these ranks. The merge that makes a token joins the two
    parts left when its bytes are merged by the lower ranks."""
    names = byte_characters()

    def named(token: bytes) -> str:
        return "".join(map(names.__getitem__, token))

    merges = []
    for token in sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            i = min(range(len(parts) - 1),
                    key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        merges.append((named(parts[0]), named(parts[1])))
    made = Tokenizer(models.BPE(vocab={named(t): r for t, r in ranks.items()}, merges=merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return made.to_str()


def offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def split_pieces(text: str, window: int = WINDOW) -> Iterator[list[str]]:
    """The pieces of a text, some at a time. Where a window ends within the text, its last two
    pieces may go on behind it (a contraction is cut into two), so the next one begins there."""
    find = regex.compile(SPLIT).findall
    at, size = 0, window
    while at + size < len(text):
        pieces = find(text, at, at + size)[:-2]
        if pieces:
            yield pieces
            at += sum(map(len, pieces))
            size = window
        else:
            size *= 2
    yield find(text, at)


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once; ``with_starts`` also gives the
    character at which each token starts."""

    def __init__(self, tokenizer: str, with_starts: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.with_starts = with_starts
        self.ids: dict[str, bytes] = {}  # as 32-bit numbers, as the starts
        self.starts: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.starts.clear()
        for new in batched(pieces.difference(self.ids), TOGETHER):
            for piece, made in zip(new, self.tokenizer.encode_batch(list(new), add_special_tokens=False)):
                self.ids[piece] = array("i", made.ids).tobytes()
                if self.with_starts:
                    self.starts[piece] = array("i", [s for s, _ in made.offsets]).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids and starts (none unless asked for) of a text."""
        ids, starts, done = [b""], [np.zeros(0, np.int32)], 0
        for pieces in split_pieces(text):
            self.learn(set(pieces))
            own = list(map(self.ids.__getitem__, pieces))
            ids.append(b"".join(own))
            if self.with_starts:
                ends = done + np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                within = np.frombuffer(b"".join(map(self.starts.__getitem__, pieces)), np.int32)
                starts.append(within + np.repeat(ends[:-1], [len(i) // 4 for i in own]))
                done = ends[-1]
        return np.frombuffer(b"".join(ids), np.int32), np.concatenate(starts)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str, with_starts: bool) -> PieceEncoder:
    return PieceEncoder(tokenizer, with_starts)


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token by id: its characters, taken back to the bytes they stand for."""
    byte = {c: b for b, c in byte_characters().items()}
    made = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, number in tokenizer.get_vocab().items():
        made[number] = bytes(map(byte.__getitem__, token))
    return made


def digest(words: list[bytes], ids: np.ndarray, between: bytes = b"") -> str:
    """SHA-256 of the words that stand for ``ids``, joined by ``between``."""
    made = hashlib.sha256()
    for k in range(0, len(ids), WINDOW):
        made.update(between if k else b"")
        made.update(between.join(map(words.__getitem__, ids[k:k + WINDOW].tolist())))
    return made.hexdigest()


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 keep: list[str] | None = None, with_starts: bool = False,
                 with_digests: bool = False) -> DataFrame:
    """Add ``token_ids``. Special tokens' names in a text are plain text; a null text has no
    tokens.

    ``with_starts`` adds ``token_starts``, the character (from 0) where each token starts;
    tokens within one character share it. ``with_digests`` adds SHA-256 digests of the ids
    (``ids_sha256``; decimal, joined by spaces) and of the bytes they decode to
    (``decoded_sha256``), made in the same pass.
    """
    tokenizer = df.sparkSession.sparkContext.broadcast(build_tokenizer(ranks))
    fields = ["token_ids array<int>"] + ["token_starts array<int>"] * with_starts \
        + ["ids_sha256 string", "decoded_sha256 string"] * with_digests

    def start():
        encoder = _encoder(tokenizer.value, with_starts)
        decoded = token_bytes(encoder.tokenizer) if with_digests else []
        decimal = [str(i).encode() for i in range(len(decoded))]

        def encode(values: pa.Array) -> list[pa.Array]:
            made = [encoder.encode(t.as_py() or "") for t in values]
            lists = offsets(np.array([len(ids) for ids, _ in made]))
            columns = [pa.ListArray.from_arrays(lists, np.concatenate(part))
                       for part in list(zip(*made))[:1 + with_starts]]
            if with_digests:
                columns.append(pa.array([digest(decimal, ids, b" ") for ids, _ in made]))
                columns.append(pa.array([digest(decoded, ids) for ids, _ in made]))
            return columns

        return encode

    return add_columns(df, text, ", ".join(fields), start, keep)


def decode_tokens(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``, which are the text's UTF-8 bytes
    if the ids are those of a whole text. A null list gives no bytes."""
    tokenizer = df.sparkSession.sparkContext.broadcast(build_tokenizer(ranks))

    def start():
        word = token_bytes(Tokenizer.from_str(tokenizer.value)).__getitem__
        return lambda values: [pa.array(
            [b"".join(map(word, v.as_py() or ())) for v in values], pa.binary())]

    return add_columns(df, ids, "decoded binary", start, keep)


def token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return the number of tokens with
    digests of the ids (decimal, joined by spaces) and of the decoded bytes. ``folder``
    holds the rank file and defaults to the environment's ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks, keep=["doc_id"], with_digests=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          "ids_sha256", "decoded_sha256")
