"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its encoding.  For each
prefix, an Aho-Corasick automaton gives the vocabulary's tokens that end there;
the last token is the one that is compatible with the last token of the prefix
before it, which means that encoding the two together merges nothing across
their boundary.  Following the stored tokens back from the end gives the
encoding, in time linear in the word's length.

Vocabularies are ``tokenizers`` JSON files whose model is BPE with the word end
``</w>``, lower-cased input, and white space dropped.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.text import text_slices

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
END_MARK = "\u0100"  # stands for the word end in the automaton; no byte is read as this character
NEVER = float("inf")
NONE = -1  # in place of a token's id
REMEMBERED = 300_000  # words kept per worker; others are encoded again
LONGEST_REMEMBERED = 32  # characters; text without spaces would fill the memory otherwise
SCHEMA = "doc_id long, n_tokens long, ids string, decoded string"

# Contractions, letter runs, single digits, other runs: the units that are encoded.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() also cuts at these; Unicode doesn't count them as white space.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PrefixEncoder:
    """Encodes single words, given as one character a byte, into lists of token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.n_ids = max(vocabulary.values()) + 1
        self.rank = {vocabulary[left] * self.n_ids + vocabulary[right]: rank
                     for rank, (left, right) in enumerate(merges) if left in vocabulary and right in vocabulary}
        self.known: dict[int, bool] = {}
        # The two tokens that each token is merged from and that merge's rank.
        self.left, self.right, self.merged = (array("i", [NONE]) * self.n_ids for _ in range(3))
        self.size = array("i", [0]) * self.n_ids
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        made_by: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            made_by.setdefault(left + right, rank)
        byte_of = {ord(symbol): b for b, symbol in enumerate(byte_symbols())}
        for token in sorted(vocabulary, key=lambda t: made_by.get(t, -1)):
            number = vocabulary[token]
            if token in made_by:
                left, right = (vocabulary.get(piece, NONE) for piece in merges[made_by[token]])
                if NONE in (left, right) or not self.size[left] or not self.size[right] or not self._apart(left, right, True):
                    continue  # encoding its characters gives other tokens
                self.left[number], self.right[number], self.merged[number] = left, right, made_by[token]
            marked = token.removesuffix(WORD_END).translate(byte_of) + (END_MARK if token.endswith(WORD_END) else "")
            self.size[number] = len(marked)
            self.automaton.add_word(marked, number)
        self.automaton.make_automaton()

    def _edge(self, token: int, inner: array) -> list[tuple[int, float]]:
        """A token's pieces along one edge, outermost first, each with the rank
        of the merge that takes it up."""
        pieces, taken = [], NEVER
        while token != NONE:
            pieces.append((token, taken))
            token, taken = inner[token], self.merged[token]
        return pieces

    def _apart(self, left: int, right: int, joined: bool = False) -> bool:
        """Whether nothing merges across the boundary of two tokens.

        Two pieces beside the boundary merge if that comes before either is
        taken up inside its own token; of equal merges the left one comes
        first.  With ``joined``, the merge of the two whole tokens is allowed.
        """
        after = self._edge(right, self.left)
        for a, a_taken in self._edge(left, self.right):
            for b, b_taken in after:
                rank = self.rank.get(a * self.n_ids + b)
                if rank is not None and rank < a_taken and rank <= b_taken and not (
                        joined and a_taken is NEVER and b_taken is NEVER):
                    return False
        return True

    def compatible(self, left: int, right: int) -> bool:
        pair = left * self.n_ids + right
        found = self.known.get(pair)
        if found is None:
            found = self._apart(left, right)
            if len(self.known) < REMEMBERED:
                self.known[pair] = found
        return found

    def encode(self, word: str) -> list[int]:
        last, size = [NONE] * (len(word) + 2), self.size
        for end, token in self.automaton.iter(word + END_MARK):
            if last[end + 1] == NONE:
                start = end + 1 - size[token]
                if not start or (last[start] != NONE and self.compatible(last[start], token)):
                    last[end + 1] = token
        ids, at = [], len(word) + 1
        while at:
            ids.append(last[at])
            at -= size[last[at]]
        return ids[::-1]


class Tokenizer:
    """Encodes whole texts and decodes them again, remembering frequent words.

    An encoded text is a string with one character per token, whose code point
    is the token's id: every worker remembers many words, and lists of numbers
    take several times the memory.
    """

    def __init__(self, description: str):
        settings = json.loads(description)
        vocabulary = settings["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.words = PrefixEncoder({t: i for t, i in vocabulary.items() if t not in self.special}, settings["model"]["merges"])
        names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.numbers = pa.array(map(str, range(len(self.names))), pa.string())
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.units: dict[str, str] = {}
        self.chunks: dict[str, str] = {}

    def encode_unit(self, unit: str) -> str:
        found = self.units.get(unit)
        if found is None:
            found = "".join(map(chr, self.words.encode(unit.encode().decode("latin-1"))))
            if len(unit) <= LONGEST_REMEMBERED and len(self.units) < REMEMBERED:
                self.units[unit] = found
        return found

    def encode_chunk(self, chunk: str) -> str:
        """Encodes a stretch without white space."""
        units = UNITS.findall(chunk)
        # A chunk of one unit shares its strings with that unit.
        found = self.encode_unit(chunk) if units == [chunk] else "".join(map(self.encode_unit, units))
        if len(chunk) <= LONGEST_REMEMBERED and len(self.chunks) < REMEMBERED:
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> str:
        known, encoded = self.chunks.get, []
        parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        for part in parts:
            if part in self.special:
                encoded.append(chr(self.special[part]))
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = WHITE_SPACE.split(part) if SEPARATORS.search(part) else part.split()
            encoded += [known(c) or self.encode_chunk(c) for c in chunks if c]
        return "".join(encoded)

    def spell(self, encoded: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each encoded text as decimal numbers joined by spaces, and its decoded text."""
        ids = np.frombuffer("".join(encoded).encode("utf-32-le", "surrogatepass"), dtype=np.int32)
        offsets = pa.array(np.cumsum([0, *map(len, encoded)]), pa.int32())
        return tuple(pc.binary_join(pa.ListArray.from_arrays(offsets, spelling.take(pa.array(ids))), " ")
                     for spelling in (self.numbers, self.names))

    def round_trip(self, text: str) -> tuple[str, str]:
        """The text's ids, joined by spaces, and the text decoded from them."""
        ids, decoded = self.spell([self.encode(text)])
        return ids[0].as_py(), decoded[0].as_py()


_loaded: dict[str, Tokenizer] = {}


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document (doc_id, text): the number of tokens, their ids as decimal
    numbers joined by one space, and the text decoded from them.

    ``vocabulary`` is the path of the vocabulary file, read where the job is
    started.  A null text counts as empty and has no tokens.  Every row is
    handled by itself, repeated ones and those without an id too.
    """
    with open(vocabulary, encoding="utf-8") as file:
        description = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded.get(vocabulary) or _loaded.setdefault(vocabulary, Tokenizer(description.value))
        for batch in batches:
            for part, _, _ in text_slices(batch):
                encoded = [tokenizer.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, encoded), pa.int64()), *tokenizer.spell(encoded)],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def encoded_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens, and hashes of the ids and the decoded text, per document."""
    encoded = encode_and_decode(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select("doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
