"""SentencePiece models encoded and decoded by the tokenizers library.

The model file's protobuf gives the pieces, their scores, the normaliser and the
byte fallback; from these the same tokenizer is rebuilt. Word by word, its ids
are compared with those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.llm.piece_cache import PieceCache, use_task_threads

MARK = "▁"  # stands for a space inside pieces
_UNIGRAM = 1
_BYTE = 6


class SentencePieceCodec:
    """Encodes and decodes as the SentencePiece model in ``path`` does."""

    def __init__(self, path: str):
        use_task_threads()
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Tokenizer, decoders, models, normalizers

        with open(path, "rb") as f:
            data = f.read()
        spec = sentencepiece_model_pb2.ModelProto.FromString(data)
        rules = spec.normalizer_spec
        pieces = [(p.piece, p.score) for p in spec.pieces]
        fallback = any(p.type == _BYTE for p in spec.pieces)
        unknown = spec.trainer_spec.unk_id
        if spec.trainer_spec.model_type == _UNIGRAM:
            model = models.Unigram(pieces, unknown, fallback)
        else:
            model = models.BPE(
                {p: i for i, (p, _) in enumerate(pieces)}, self._merges(pieces),
                unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback,
            )
        self._tokenizer = Tokenizer(model)
        self._tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
            + ([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])
        )
        # What each id stands for; a byte piece such as <0x0A> is that byte.
        self._surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode() for p in spec.pieces
        ]
        self._characters = normalizers.Precompiled(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._squeeze, self._prefix = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        # A piece with a mark after another character could span two words; texts are then encoded whole.
        crossing = any(re.search(f"[^{MARK}]{MARK}", p) for p, _ in pieces)
        self._words = re.compile(r"(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+").findall
        self._library = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._differing: set[str] = set()
        self._cache = PieceCache(self._encode_words)

    @staticmethod
    def _merges(pieces: list[tuple[str, float]]) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best-scored result first."""
        known = {p for p, _ in pieces}
        ranked = sorted((p for p in pieces if len(p[0]) > 1), key=lambda p: -p[1])
        return [(p[:i], p[i:]) for p, _ in ranked for i in range(1, len(p)) if p[:i] in known and p[i:] in known]

    def normalise(self, text: str) -> str:
        if self._characters:
            text = self._characters.normalize_str(text)
        if self._squeeze:
            text = re.sub(" {2,}", " ", text).strip(" ")
        return (MARK if self._prefix and text else "") + text.replace(" ", MARK)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        if self._prefix and not self._squeeze and not self._characters:  # a word alone is then normalised as in its text
            marked = [(w, i) for w, i in zip(words, ids) if w[0] == MARK and w != MARK]
            expected = self._library.encode([w[1:].replace(MARK, " ") for w, _ in marked], num_threads=1)
            self._differing = {w for w, e in ((w, e) for (w, i), e in zip(marked, expected) if i != e)} | self._differing
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for ids in self._cache.encode(texts, lambda t: self._words(self.normalise(t))):
            yield np.frombuffer(ids, "<u4")

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self._decode_one(i.tolist()) for i in ids]

    def _decode_one(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self._surface.__getitem__, ids)).decode()
        except (UnicodeDecodeError, IndexError):  # bytes that make no character, or unknown ids
            return self._tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self._prefix and text[:1] == " " else text

    def agrees(self, text: str | None) -> bool:
        """Whether the sentencepiece library gives every word of ``text`` the same ids."""
        return not self._differing or self._differing.isdisjoint(self._words(self.normalise(text or "")))


@lru_cache(maxsize=2)
def codec(path: str) -> SentencePieceCodec:
    """The codec of a model file, kept by each worker process."""
    return SentencePieceCodec(path)


def _encoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column(1).to_pylist()
                ids = list(c.encode(texts))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32)
                back = c.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                        pa.array(np.diff(ends).astype(np.int64)),
                        pa.array([b == (t or "") for b, t in zip(back, texts)], pa.bool_()),
                        pa.array([c.agrees(t) for t in texts], pa.bool_()),
                    ],
                    ["doc_id", "ids", "n_tokens", "round_trip", "parity"],
                )

    return run


def encode_documents(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text under a SentencePiece model.

    Returns ``doc_id``, ``ids``, ``n_tokens``, ``round_trip`` (decoding the ids gives
    the text back) and ``parity`` (the sentencepiece library agrees on every word).
    A null or empty text has no ids and round-trips. Repeated rows each get their
    row; other columns play no part. ``model_path`` must be readable on every
    executor.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        _encoder(model_path), "doc_id long, ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: ``doc_id``, ``text``. Null or empty ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.array(i or [], np.int64) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codec(model_path).decode(ids), pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(run, "doc_id long, text string")
