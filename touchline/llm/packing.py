"""Pack tokenized documents into as few fixed-length training sequences as possible.

Bin packing by a grouping genetic algorithm. Its genes are whole bins:
crossover copies well-filled bins of one parent into the other, removes the
bins that then hold an item twice, and puts the displaced items back by best
fit. Pieces are dealt at random to shards of a few thousand, so a shard fits
one task at any corpus size and costs at most a bin or so. Each shard is
evolved on several islands, each its own task; between epochs every island
receives its neighbour's best packing through a shuffle.
"""

from __future__ import annotations

import bisect
import json
import random

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.piece_encoding import model_path, worker_state
from touchline.session import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1
SHARD_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 12, 5
CACHED_WORDS = 500_000  # remembered per Python worker before it starts anew
# Characters that keep their form under composition and lower-case one by one.
PLAIN = regex.compile("[!-~¡-įı-ſ‐-‧€]+")
WORD_END = "\x01"


class WordTokenizer:
    """Token ids of a lower-casing word-level BPE tokenizer file, as unsigned 32-bit bytes.

    White space always ends a word, so words are encoded once and remembered.
    Plain words run through a faster merge engine on the same vocabulary, with
    the word-end mark as one more byte; all others through the file's own pipeline."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        parsed = json.loads(spec)
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"])
        suffix = parsed["model"]["end_of_word_suffix"]
        special = {t["id"] for t in parsed["added_tokens"]}
        # Byte-level vocabularies write the bytes without a visible character as U+0100 and up.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {}
        for token, i in parsed["model"]["vocab"].items():
            if i not in special:
                ends = token.endswith(suffix) and token != suffix
                body = token[:-len(suffix)] if ends else token
                ranks[bytes(byte[c] for c in body) + WORD_END.encode() * ends] = i
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks,
                                        special_tokens={})
        self.known: dict[str, bytes] = {"": b""}
        self.known_parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        found = self.known_parts[part] = np.array(self.merges.encode_ordinary(part + WORD_END), "<u4").tobytes()
        return found

    def word(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join([self.known_parts.get(p) or self.part(p) for p in self.parts.findall(word.lower())])
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
            self.known_parts.clear()
        words = (text or "").replace("\n", " ").split(" ")
        for w in words:
            if w not in known:
                known[w] = self.word(w)
        return b"".join(map(known.__getitem__, words))


def token_pieces(text: Column, spark: SparkSession, tokenizer_file: str, capacity: int = CAPACITY) -> Column:
    """Array of (start, length, ids): a text's ids and the end mark, cut only where longer than ``capacity``.

    ``ids`` are unsigned 32-bit little-endian numbers in a row, as ``numpy.frombuffer(ids, "<u4")`` reads them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        state = worker_state(spark, spec=f.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.pandas_udf("array<struct<start: long, length: long, ids: binary>>")
    def pieces(texts: pd.Series) -> pd.Series:
        kept = state.value
        if "tokenizer" not in kept:
            kept["tokenizer"] = WordTokenizer(kept["spec"])

        def cut(text):
            ids = kept["tokenizer"].encode(text) + end
            return [{"start": at // 4, "length": len(part) // 4, "ids": part}
                    for at in range(0, len(ids), 4 * capacity) for part in [ids[at:at + 4 * capacity]]]
        return texts.map(cut)
    return pieces(text)


def place(bins: list[list[int]], items: list[int], size: list[int], capacity: int) -> list[list[int]]:
    """Best fit, longest first: each item goes to the fullest bin with room for it."""
    room = sorted((capacity - sum(size[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=size.__getitem__, reverse=True):
        at = bisect.bisect_left(room, (size[item], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        bisect.insort(room, (left - size[item], k))
    return bins


def cross(a: list[list[int]], b: list[list[int]], size: list[int], capacity: int, rng: random.Random):
    """A child of ``a`` with well-filled bins of ``b`` injected whole."""
    fill = [sum(size[i] for i in x) for x in b]
    full = sorted(range(len(b)), key=fill.__getitem__, reverse=True)[:max(1, len(b) * 2 // 3)]
    gift = [b[k] for k in rng.sample(full, max(1, len(full) // 3))]
    given = {i for x in gift for i in x}
    kept, loose = [], []
    for x in a:
        if given.isdisjoint(x):
            # the emptiest bins are broken up too: their items may fill gaps elsewhere
            (kept.append(list(x)) if sum(size[i] for i in x) > 0.97 * capacity or rng.random() < 0.7 else loose.extend(x))
        else:
            loose.extend(i for i in x if i not in given)
    return place(kept + [list(x) for x in gift], loose, size, capacity)


def evolve(size: list[int], elites: list[list[list[int]]], capacity: int, rng: random.Random) -> list[list[int]]:
    """The best packing after some generations that start from ``elites`` or best fit."""
    def worth(bins):  # fewer bins first, then unevenly filled ones
        return len(bins), -sum(sum(size[i] for i in x) ** 2 for x in bins)
    least = -(-sum(size) // capacity)
    people = elites or [place([], range(len(size)), size, capacity)]
    while len(people) < POPULATION and len(people[0]) > least:
        some = rng.sample(range(len(size)), len(size) // 3)
        chosen = set(some)
        people.append(place(place([], some, size, capacity), [i for i in range(len(size)) if i not in chosen],
                            size, capacity))
    people = sorted(((worth(p), k, p) for k, p in enumerate(people)))
    for turn in range(GENERATIONS):
        if people[0][0][0] <= least or len(people) < 2:
            break
        children = []
        for k in range(POPULATION - 1):
            one, two = rng.sample(people, 2)
            child = cross(one[2], two[2], size, capacity, rng)
            children.append((worth(child), (turn + 1) * POPULATION + k, child))
        people = sorted(people + children)[:POPULATION]
    return people[0][2]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces (``item`` unique, ``length`` at most ``capacity``) to sequences.

    Returns item, sequence_id and offset; every piece appears once, sequences
    have no gaps. An empty table gives an empty result."""
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    split = pieces.select(F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard"), "item",
                          F.col("length").cast("long").alias("length"))
    people = split.select("*", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                          F.lit(0).alias("source"), F.lit(-1).cast("long").alias("bin"))
    columns = "shard long, item long, length long, island int, source int, bin long"

    def evolver(epoch: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            base = rows[rows["source"] == 0].sort_values("item")
            size, elites = base["length"].tolist(), []
            for _, found in rows[rows["bin"] >= 0].groupby("source"):
                bins: dict[int, list[int]] = {}
                for k, b in enumerate(found.sort_values("item")["bin"].tolist()):
                    bins.setdefault(b, []).append(k)
                elites.append(list(bins.values()))
            best = evolve(size, elites, capacity, random.Random(int(key[0]) * 1000 + int(key[1]) * 10 + epoch))
            where = np.empty(len(size), "int64")
            for b, members in enumerate(best):
                where[members] = b
            return base.assign(bin=where)[["shard", "item", "length", "island", "source", "bin"]]
        return run

    for epoch in range(EPOCHS):
        if epoch:  # each island keeps its best packing and sends a copy to the next one
            people = people.select("shard", "item", "length", F.explode(F.array(
                F.struct("island", F.lit(0).alias("source")),
                F.struct(((F.col("island") + 1) % ISLANDS).alias("island"), F.lit(1).alias("source")))).alias("to"), "bin"
            ).select("shard", "item", "length", "to.island", "to.source", "bin")
        people = people.groupBy("shard", "island").applyInPandas(evolver(epoch), columns)

    def lay_out(rows: pd.DataFrame) -> pd.DataFrame:
        best = rows.groupby("island")["bin"].max().idxmin()
        rows = rows[rows["island"] == best].sort_values(["bin", "item"])
        return pd.DataFrame({"item": rows["item"], "sequence_id": rows["shard"] * 2 ** 32 + rows["bin"],
                             "offset": rows.groupby("bin")["length"].cumsum() - rows["length"]})
    return people.groupBy("shard").applyInPandas(lay_out, "item long, sequence_id long, offset long")


def document_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of every document: item (unique), doc_id, piece, start, length and ids."""
    found = documents.select("doc_id", F.posexplode(
        token_pieces(F.col("text"), documents.sparkSession, tokenizer_file, capacity)).alias("piece", "at"))
    return found.select(F.monotonically_increasing_id().alias("item"), "doc_id", "piece", "at.*")


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with their sequence_id and offset. They are stored, as numbers given to rows must not change."""
    stored = materialize(pieces, "token-pieces", compression="zstd")  # ids hold many zero bytes
    return stored.join(pack(stored, capacity), "item").drop("item")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document with its token ids and its place in a training sequence.

    A NULL or empty text is the end mark alone; repeated rows are packed each;
    a NULL doc_id stays NULL; other columns are left out."""
    return placed(document_pieces(documents, tokenizer_file, capacity), capacity)


def document_sequences(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens of the 49k word vocabulary; checksums stand for the ids."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = document_pieces(documents, model_path(tokenizer_dir, "word_bpe_49k.json"))
    return placed(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
