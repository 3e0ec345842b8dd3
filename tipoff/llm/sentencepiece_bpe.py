"""SentencePiece encoding and decoding with a merge-type model.

The encoding of a text's prefix always ends with one certain token. So a table
over all prefixes, each entry holding that last token, describes the encoding
of them all, and following it back from the end gives the ids of the text. An
automaton finds the pieces that end at each position; the one that is right is
the one whose pair with the last token before it would not be merged otherwise.

No piece joins characters across the start of a run of spaces, nor across
characters that no longer piece contains, so texts are encoded in such parts
and repeated parts only once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import free_name, table, text_or_empty

MARK = "▁"
#: Entries that a task remembers before it starts afresh.
REMEMBERED = 1 << 19


class _Memory(dict):
    """Results of ``compute`` by argument, forgotten when there are too many."""

    def __init__(self, compute) -> None:
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class MergeEncoder:
    """Encodes and decodes like the SentencePiece library does for ``model``
    (the bytes of a merge-type model file with byte fallback and without
    further normalisation)."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.byte_ids, self.rank, self.piece_id, self.surface = [0] * 256, {}, {}, []
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif sp.is_control(i):
                self.surface.append(b"")
            elif sp.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.piece_id[piece] = i
                self.rank[piece] = -sp.get_score(i)
                self.surface.append(piece.replace(MARK, " ").encode())
        self.silent, self.byte_set = {self.begin, self.end}, set(self.byte_ids)
        self.automaton = ahocorasick.Automaton()
        for piece in self.piece_id:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        joined = {c for piece in self.piece_id if len(piece) > 1 for c in piece}
        if any(MARK in piece.lstrip(MARK) for piece in self.piece_id):
            raise ValueError("the model has pieces that span words")
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        self.parts = re.compile(f"{MARK}+[^{MARK}{alone}]*|[^{MARK}{alone}]+|[{alone}]")
        self.known = _Memory(self._encode_part)
        self.fits = _Memory(self._fits)
        self.piece_bytes = _Memory(self._id_bytes)

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging, best pair first."""
        pieces = list(text)
        while len(pieces) > 1:
            pairs = [self.rank.get(a + b, float("inf")) for a, b in zip(pieces, pieces[1:])]
            best = min(pairs)
            if best == float("inf"):
                break
            at = pairs.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether the two pieces stay apart when they meet; with "" for the
        first, whether the second is what merging its characters gives."""
        return self._merge(pair[0] + pair[1]) == [p for p in pair if p]

    def _id_bytes(self, piece: str) -> bytes:
        known = self.piece_id.get(piece)
        ids = [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def last_pieces(self, part: str) -> list[str]:
        """The last piece of the encoding of each prefix of ``part``."""
        last: list[str] = []
        fits, done = self.fits, 0
        for end, piece in self.automaton.iter(part):  # by end, longest first
            if end < done:
                continue
            while done < end:  # a character that the model has no piece for
                last.append(part[done])
                done += 1
            start = end - len(piece)
            if fits[last[start] if start >= 0 else "", piece]:
                last.append(piece)
                done += 1
        last.extend(part[done:])
        return last

    def _encode_part(self, part: str) -> bytes:
        last, pieces, end = self.last_pieces(part), [], len(part)
        while end:
            piece = last[end - 1]
            pieces.append(self.piece_bytes[piece])
            end -= len(piece)
        pieces.reverse()
        return b"".join(pieces)

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, begin and end ids included, as little-endian
        unsigned 32-bit integers."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        known = self.known
        body = b"".join([known[part] for part in self.parts.findall(marked)])
        return self.begin.to_bytes(4, "little") + body + self.end.to_bytes(4, "little")

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        surface, ids = self.surface, memoryview(ids).cast("I")
        text = b"".join([surface[i] for i in ids])
        first = next((i for i in ids if i not in self.silent), None)
        if first is not None and first not in self.byte_set:
            text = text.removeprefix(b" ")  # stands for the start of the text
        return text.decode("utf-8", "replace_bytes")


def _replace_bytes(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace_bytes", _replace_bytes)

_encoders: dict[bytes, MergeEncoder] = {}


def encoder_for(model: bytes) -> MergeEncoder:
    """The encoder of ``model``, kept with its memory for later tasks of the
    same Python process."""
    digest = sha256(model).digest()
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = MergeEncoder(model)
    return _encoders[digest]


def _encode_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            columns = batch.columns[:-1] + [pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, batch.schema.names[:-1] + ["ids"])

    return run


def _digest_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def model_file(path: str | None = None) -> str:
    """``path``, or the merge-type model in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared_model(spark, path: str | None):
    with open(model_file(path), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with their ids in a new last column ``token_ids`` (little-endian
    unsigned 32-bit integers); null texts count as empty. A column of that name
    is replaced. The model file (about 0.5 MB) is sent to every executor."""
    model, rest = _shared_model(docs.sparkSession, path), [c for c in docs.columns if c.lower() != "token_ids"]
    kept = docs.select(*[F.col(f"`{c}`") for c in rest])
    text = free_name(kept, "encoded_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", token_ids binary"
    return kept.withColumn(text, text_or_empty()).mapInArrow(_rename_last(_encode_batches(model), "token_ids"), schema)


def _rename_last(run, name: str):
    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield pa.record_batch(batch.columns, batch.schema.names[:-1] + [name])

    return renamed


def encoded_corpus(spark, folder: str) -> DataFrame:
    """Number and digest of each document's ids, and of the text they give."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = _shared_model(spark, None)
    return docs.mapInArrow(_digest_batches(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
