"""Encode texts into the ids of a merge-type SentencePiece model, and decode them.

A merge-type encoding has a useful property: every prefix of a text has exactly one last
token, whatever follows.  One pass over the text therefore fills a table of last tokens.  An
automaton names the pieces that end at each character, and the first one that can stand
after the last token of the prefix before it is the one.  Two tokens can stand together if
merging their joint text gives these two tokens again.  Walking the table backwards yields
the ids.  The work is linear in the length of the text, also for texts without spaces.

Texts are cut where no piece can span, and the results for such short stretches are kept.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm import words

#: Stretches of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: The same in bytes of text and ids, as stretches are long in scripts without spaces.
REMEMBERED_BYTES = 128 << 20
_SPACE_MARK = "▁"


class Pieces(dict):
    """The vocabulary, its prefix table method, and the ids (packed) of stretches met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        self.held = 0
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.score: dict[str, float] = {}
        self.texts: list[str] = []      # of each id, bytes of 128 and more as lone surrogates
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.texts.append(chr(value) if value < 128 else chr(0xDC00 + value))
            elif lib.is_control(i) or lib.is_unused(i):
                self.texts.append("")
            elif lib.is_unknown(i):
                self.texts.append(" ⁇ ")
            else:
                text = piece.replace(_SPACE_MARK, " ")
                self.texts.append(text)
                self.score[text] = lib.get_score(i)
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        longer = [p for p in self.score if len(p) > 1]
        alone = "".join(c for c in "\n\t\r0123456789" if not any(c in p for p in longer))
        after_text = any(" " in p.lstrip(" ") for p in longer)
        c = re.escape(alone)
        #: Cuts before each run of spaces and around characters that no longer piece holds.
        self.stretch = re.compile(".+" if after_text else f" *[^ {c}]+| +|[{c}]" if c else " *[^ ]+| +", re.S)
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none form a piece."""
        parts = list(text)
        while True:
            best, at = -float("inf"), -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1], -float("inf"))
                if score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (or start a text, for -1)."""
        key = before, token
        if key not in self.fits:
            wanted = [self.texts[i] for i in key if i >= 0]
            self.fits[key] = self.merged("".join(wanted)) == wanted
        return self.fits[key]

    def ids(self, text: str) -> list[int]:
        last = [-1] * (len(text) + 1)   # last token of each prefix; -1 where its last character is unknown
        lengths = [1] * (len(text) + 1)
        for at, (token, length) in self.automaton.iter(text):
            if last[at + 1] < 0 and self.fit(last[at + 1 - length], token):
                last[at + 1], lengths[at + 1] = token, length
        out, at = [], len(text)
        while at:
            if last[at] >= 0:
                out.append(last[at])
            else:
                out.extend(self.byte_ids[b] for b in reversed(text[at - 1].encode()))
            at -= lengths[at]
        return out[::-1]

    def __missing__(self, stretch: str) -> bytes:
        packed = np.array(self.ids(stretch), dtype="<u4").tobytes()
        self[stretch] = packed
        self.held += 4 * len(stretch) + len(packed)
        return packed

    def forget(self) -> None:
        """Start afresh once too much is remembered."""
        if len(self) > REMEMBERED or self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers, with begin and end ids."""
        inner = self.stretch.findall(" " + text.replace(_SPACE_MARK, " ")) if text else []
        marks = np.array([self.begin, self.end], dtype="<u4").tobytes()
        return marks[:4] + b"".join(map(self.__getitem__, inner)) + marks[4:]

    def decode(self, packed: bytes) -> bytes:
        """The UTF-8 text of packed ids; bytes that form no character become U+FFFD."""
        text = "".join(map(self.texts.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))
        text = text[1:] if text.startswith(" ") else text
        try:
            return text.encode()
        except UnicodeEncodeError:      # bytes of characters outside the vocabulary
            whole = text.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape")
            return re.sub("[\ud800-\udfff]", "�", whole).encode()


_loaded: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The worker's own copy, kept between tasks."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Pieces(model)
    return _loaded[key]


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document ``doc_id``, packed ``ids``, ``n_tokens`` and the text ``decoded`` from them.

    ``model_file`` is read by the Spark driver.  A null text is an empty one, whose ids are
    the begin and end ids.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for start, end in words.small_batches(batch.column("text")):
                part = batch.slice(start, end - start)
                ids = [pieces.encode(t or "") for t in part.column("text").to_pylist()]
                decoded = [pieces.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "ids", "decoded"])
                pieces.forget()
                if sys.getsizeof(pieces.fits) > 64 << 20:
                    pieces.fits.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and hashes of the ids and of the decoded text."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
