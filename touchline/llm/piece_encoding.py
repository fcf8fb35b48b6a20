"""Subword encoding and decoding with a merge-type (BPE) piece vocabulary.

A text's encoding is the one token sequence in which every adjacent pair of
tokens survives re-merging. It is found by backtracking: take the longest
piece that an Aho-Corasick automaton finds at a position, keep it if it is
compatible with the token before it, else try the next shorter piece, else
step back. A bitfield marks positions from which no valid sequence leads on,
so none is tried twice.

No piece holds a space after another character, and none holds a line break.
Texts are cut there into segments, mostly a space and a word, and frequent
segments are remembered.
"""

from __future__ import annotations

import hashlib
import os
import re

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
CACHED_WORDS = 600_000  # remembered per Python worker before it starts anew
CACHED_LENGTH = 40


class PieceCoder:
    """Encodes and decodes texts with the pieces of a BPE model file's bytes."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        own = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i)
                                              or lib.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in own}
        self.score = {self.pieces[i]: lib.get_score(i) for i in own}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[str, str] | None] = {}
        # Reversed pieces over reversed text report, at each start, the longest piece first.
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece[::-1], (len(piece), i))
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Merge characters by best score, leftmost first: the definition, for short strings."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1),
                       key=lambda k: (self.score.get(parts[k] + parts[k + 1], float("-inf")), -k))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging both tokens' characters anew gives the same two tokens."""
        ok = self.pairs.get((left, right))
        if ok is None:
            a, b = self.pieces[left], self.pieces[right]
            ok = self.pairs[left, right] = self.merge(a + b) == [a, b]
        return ok

    def encode_segment(self, text: str) -> list[int]:
        n = len(text)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(text[::-1]):
            starting[n - 1 - end].append(match)
        out: list[int] = []
        taken: list[tuple[int, int]] = []  # start and choice of each token in out
        failed = bytearray(n + 1)
        begin = pos = choice = 0  # no token crosses begin: a character without a piece ends there
        while pos < n:
            if not starting[pos] and text[pos] not in self.ids:
                out += [self.bytes[b] for b in text[pos].encode()]
                taken += [(pos, 0)] * (len(out) - len(taken))
                pos = begin = pos + 1
                continue
            for k in range(choice, len(starting[pos])):
                length, token = starting[pos][k]
                if not failed[pos + length] and (pos == begin or self.compatible(out[-1], token)):
                    out.append(token)
                    taken.append((pos, k))
                    pos, choice = pos + length, 0
                    break
            else:
                failed[pos] = 1
                out.pop()
                pos, choice = taken.pop()
                choice += 1
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        text = self.joined(ids)
        return text[1:] if text.startswith(" ") else text

    def joined(self, ids: list[int]) -> str:
        out = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids)
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without begin or end ids."""
        if not text:
            return []
        return [i for part in SEGMENT.findall(SPACE + text.replace(" ", SPACE)) for i in self.encode_segment(part)]

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Token count, SHA-256 of the comma-joined ids and SHA-256 of the decoded text."""
        text, found = text or "", None
        if text and not (text[0] == " " or "  " in text or SPACE in text):
            # single spaces: every word is a segment, the first one of a line without its space
            found = self.words(text.replace("\n", " \n").split(" "))
        if found is None:
            ids = self.encode(text)
            found = ",".join(map(str, ids)), self.decode(ids)
        joined, decoded = found
        count = joined.count(",") + 1 if joined else 0
        return count, hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    def words(self, words: list[str]) -> tuple[str, str] | None:
        """Comma-joined ids of the words and the text these decode to; None if a word does not come back unchanged."""
        known, long = self.known, {}
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words:
            if word not in known and word not in long:
                text = word if word[:1] == "\n" else SPACE + word
                ids = [i for part in SEGMENT.findall(text) for i in self.encode_segment(part)]
                decoded = self.joined(ids)
                (known if len(word) <= CACHED_LENGTH else long)[word] = (
                    (",".join(map(str, ids)), decoded) if decoded == text.replace(SPACE, " ") else None)
        found = [known[w] if w in known else long[w] for w in words] if long else [known[w] for w in words]
        if None in found:
            return None
        ids, texts = zip(*found)
        return ",".join(ids), "".join(texts).removeprefix(" ")


def model_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_state(spark: SparkSession, **parts):
    """A broadcast dict. Each Python worker keeps its copy between tasks, so
    what a task puts there (a coder and its memory) serves the next ones."""
    return spark.sparkContext.broadcast(parts)


def _coder(state) -> PieceCoder:
    kept = state.value
    if "coder" not in kept:
        kept["coder"] = PieceCoder(kept["model"])
    return kept["coder"]


def encode_pieces(documents: DataFrame, model_file: str, text_col: str = "text"):
    """A column of token id arrays for ``text_col``; NULL and empty texts give an empty array."""
    with open(model_file, "rb") as f:
        state = worker_state(documents.sparkSession, model=f.read())

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        coder = _coder(state)
        return texts.map(lambda t: coder.encode(t or ""))
    return encode(F.col(text_col))


def decode_pieces(frame: DataFrame, model_file: str, ids_col: str = "ids"):
    """A column of texts for the id arrays in ``ids_col``; NULL gives an empty text."""
    with open(model_file, "rb") as f:
        state = worker_state(frame.sparkSession, model=f.read())

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        coder = _coder(state)
        return ids.map(lambda x: coder.decode([] if x is None else list(x)))
    return decode(F.col(ids_col))


def piece_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the decoded text.

    NULL texts count as empty (no tokens); repeated rows are digested each;
    other columns are left out."""
    with open(model_file, "rb") as f:
        state = worker_state(documents.sparkSession, model=f.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        coder = _coder(state)
        return pd.DataFrame([coder.digest(t) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return documents.select("doc_id", digest(F.col("text")).alias("digest")).select("doc_id", "digest.*")


def document_piece_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 32k piece vocabulary."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return piece_digests(documents, model_path(tokenizer_dir, "piece_bpe_32k.model"))
