"""Byte-level BPE over whole texts: token ids, character offsets, exact decoding.

A rank file (one base64 token and its rank per line) becomes a model of the
``tokenizers`` library: every byte stands for one printable character, tokens
are spelled in those characters, and the merges are recovered from the ranks.
The model is built once, broadcast (a vocabulary has a fixed size), and applied
to Arrow batches in slices of bounded text size.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words with a leading space, numbers, punctuation runs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text encoded at a time; bounds the library's working memory.
SLICE_CHARS = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value.

    Printable Latin-1 characters stand for themselves; the rest follow from U+0100.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two parts whose merge forms ``token``, found by merging its bytes below its rank."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def model_from_ranks(rank_lines: list[str]) -> str:
    """The ``tokenizers`` model of a rank file, as JSON."""
    pairs = (line.split() for line in rank_lines if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    chars = byte_characters()
    spell = lambda token: "".join(chars[b] for b in token)
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        if len(token) > 1 and len(parts := _last_merge(token, ranks)) == 2:
            merges.append([spell(parts[0]), spell(parts[1])])
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "post_processor": None, "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False,
                                            "use_regex": False},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {spell(t): r for t, r in ranks.items()}, "merges": merges}})


class ByteBpe:
    """Encoder and decoder columns for one vocabulary."""

    def __init__(self, spark: SparkSession, rank_file: str):
        """``rank_file`` is read by Spark's executors, so all of them must reach it."""
        lines = [r[0] for r in spark.read.text(rank_file).collect()]
        self._model = spark.sparkContext.broadcast(model_from_ranks(lines))

    def encode(self, text: Column, offsets: bool = False) -> Column:
        """Token ids of each whole text (null: no tokens), as array<int>.

        With ``offsets``, a struct of ``ids``, ``starts`` and ``ends``: the
        characters of the text each token covers. A character split over
        several tokens is covered by each of them.
        """
        model = self._model

        def slices(texts: pd.Series) -> Iterator[list[str]]:
            part, size = [], 0
            for text in texts:
                part.append(text or "")
                size += len(part[-1])
                if size >= SLICE_CHARS:
                    yield part
                    part, size = [], 0
            if part:
                yield part

        if offsets:
            @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
            def encode_with_offsets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
                tokenizer = _tokenizer(model.value)
                for texts in batches:
                    found = [(e.ids, [a for a, _ in e.offsets], [b for _, b in e.offsets])
                             for part in slices(texts) for e in tokenizer.encode_batch(part, add_special_tokens=False)]
                    yield pd.DataFrame(found, columns=["ids", "starts", "ends"])
            return encode_with_offsets.asNondeterministic()(text)

        @F.pandas_udf("array<int>")
        def encode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces = _PieceEncoder(model.value)
            for texts in batches:
                yield pd.Series([pieces.encode(text or "") for text in texts], dtype=object)
        # Declared so, what uses the ids reads them; else each use would encode the text again.
        return encode_ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The exact bytes the ids stand for.

        Bytes, not text: a cut id sequence may end inside a character. Use
        ``decode_text`` for text with such remains replaced.
        """
        model = self._model

        @F.pandas_udf("binary")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = _byte_table(model.value)
            for rows in batches:
                yield pd.Series([_decoded(row, table) if row is not None else None for row in rows], dtype=object)
        return decode_ids(ids)

    def digest(self, text: Column) -> Column:
        """Number of ids of each whole text, and digests of the ids and of the bytes decoded from them.

        Encodes and decodes text by text in one Python process per task, so no
        more than one text's ids are held at a time.
        """
        model = self._model

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, table = _PieceEncoder(model.value), _byte_table(model.value)
            for texts in batches:
                found = []
                for text in texts:
                    ids = pieces.encode(text or "")
                    found.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                  hashlib.sha256(_decoded(ids, table)).hexdigest()))
                yield pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        return digests.asNondeterministic()(text)

    def encode_checked(self, text: Column) -> Column:
        """A struct of ``ids`` of each whole text and ``exact``: decoding them gives back its bytes.

        Both are done text by text in one Python process per task.
        """
        model = self._model

        @F.pandas_udf("ids array<int>, exact boolean")
        def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, table = _PieceEncoder(model.value), _byte_table(model.value)
            for texts in batches:
                ids = [pieces.encode(text or "") for text in texts]
                exact = [_decoded(i, table) == (text or "").encode("utf-8", "surrogatepass") for i, text in zip(ids, texts)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})
        return encode_and_decode.asNondeterministic()(text)

    def decode_text(self, ids: Column) -> Column:
        """The decoded text; bytes of an incomplete character become U+FFFD."""
        @F.pandas_udf("string")
        def as_text(rows: pd.Series) -> pd.Series:
            return pd.Series([None if row is None else bytes(row).decode("utf-8", "replace") for row in rows], dtype=object)
        return as_text(self.decode(ids))


class _PieceEncoder:
    """Encodes texts piece by piece and each distinct piece once while it is remembered.

    Pieces are what the split pattern matches; the model merges only inside
    them, so the ids of a text are those of its pieces in order. Texts with
    characters whose class differs between Unicode versions are left to the
    model's own splitter.
    """

    REMEMBERED, SHORT = 200_000, 7

    def __init__(self, model: str):
        import regex

        self._tokenizer = _tokenizer(model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        # Every character up to here was assigned long ago.
        self._newer = re.compile("[^\\x00-\u0557]").search
        self._ids: dict[str, bytes] = _cached.setdefault(("pieces", hash(model)), {})

    def encode(self, text: str) -> np.ndarray:
        if self._newer(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        pieces, ids = self._split(text), self._ids
        new = list({p for p in pieces if p not in ids})
        if new:
            if len(ids) > self.REMEMBERED:
                # Short pieces recur most; they stay unless they alone fill half the room.
                short = {p: i for p, i in ids.items() if len(p) <= self.SHORT}
                ids.clear()
                if len(short) < self.REMEMBERED // 2:
                    ids.update(short)
                new = list({p for p in pieces if p not in ids})
            for piece, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                ids[piece] = array("i", encoded.ids).tobytes()
        return np.frombuffer(b"".join([ids[p] for p in pieces]), np.int32)


_cached: dict[tuple[str, int], object] = {}


def _tokenizer(model: str):
    # Spark runs one task per core; the library's own threads would compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = ("tokenizer", hash(model))
    if key not in _cached:
        _cached[key] = Tokenizer.from_str(model)
    return _cached[key]


def _byte_table(model: str) -> list[bytes]:
    key = ("bytes", hash(model))
    if key not in _cached:
        back = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = json.loads(model)["model"]["vocab"]
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            table[i] = bytes(back[c] for c in token)
        _cached[key] = table
    return _cached[key]


def _decoded(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join([table[i] for i in ids.tolist()])


def token_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Per document its token count and digests of the ids and of the text decoded from them.

    A null text counts as empty; repeated rows give repeated results; other
    columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", bpe.digest(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_token_digests(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """``token_digests`` of the documents table.

    ``rank_file`` defaults to the multilingual vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), ByteBpe(spark, rank_file or default_ranks()))


def default_ranks() -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
