"""Similarity join of documents on word n-gram sets (Jaccard), as groups of linked documents.

All n-grams have one global order, that of their hashes. It is cut vertically
into fragments, and a document's n-grams within one fragment form a part of
its set. Two sets that are similar enough differ in few n-grams, so some parts
are equal; how many at least follows from the sizes.

* Candidates: documents meet on equal parts. As linked documents share several
  parts, each document may leave out its most frequent ones (the prefix
  filter), so text that many documents share brings no pairs.
* Counting: overlaps are counted fragment by fragment and summed per pair.
* Own n-grams: those that no other candidate has cannot be shared, so they
  limit what a set can have in common with any other. A set with too many of
  them links with none and is compared with none.
* Groups: documents that share a part are compared with one leader, the one with
  the smallest share of own n-grams. Only documents that are still in different
  groups, and have enough n-grams in common with other groups, are then compared
  with those that have one of their rarest n-grams. Groups are exact, yet a group
  of copies does not expand into all its pairs.
* Bounds: a profile holds how many n-grams a set has in each of 64 stretches of
  the order. The smaller counts add up to the most that two sets can share. An
  outline marks each n-gram in a bitmap of two to four bits an n-gram; bits that
  differ are n-grams that differ. So hardly any pair that does not link is
  counted out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.session import materialize, scratch_scope

WORDS, PERCENT = 4, 85
FRAGMENTS = 8  # for counting overlaps
PROFILE_BITS = 6
MANY = 127  # profile counts stop here, to fit a byte each
CLASS_RATIO = 1.6  # a size class reaches from a set size to so many times that
PART_SIZE = 4.2  # n-grams a part at the upper end of a class
WORD_BLOCK = 1 << 16
MARK_BITS = 26  # a bitmap of so many bits (as a power of two) tells which texts are needed again


def spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Hashes of a text's distinct word n-grams, in global order."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.letters = spread(np.arange(1, 257, dtype="uint64")) | np.uint64(1)
        self.base = 0x9E3779B97F4A7C15
        self.powers = self.inverses = np.ones(1, "uint64")

    def word_hashes(self, words: list[bytes]) -> np.ndarray:
        """Polynomial hashes of whole words, by differences of running sums."""
        joined = np.frombuffer(b" ".join(words), "uint8")
        if len(joined) >= len(self.powers):
            size = 2 * len(joined) + 1
            self.powers, self.inverses = (
                np.cumprod(np.concatenate([np.ones(1, "uint64"), np.full(size, base, "uint64")]), dtype="uint64")
                for base in (self.base, pow(self.base, -1, 1 << 64)))
        sums = np.zeros(len(joined) + 1, "uint64")
        np.cumsum(self.letters[joined] * self.powers[:len(joined)], out=sums[1:])
        gaps = np.flatnonzero(joined == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(joined)]])
        return spread((sums[ends] - sums[starts]) * self.inverses[starts])

    def grams(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, "uint64")
        each = np.concatenate([self.word_hashes(words[k:k + WORD_BLOCK]) for k in range(0, len(words), WORD_BLOCK)])
        size = min(self.words, len(each))
        total = np.full(len(each) - size + 1, size, "uint64")
        for k in range(size):
            total = spread(total * np.uint64(0x9E3779B97F4A7C15) + each[k:len(each) - size + 1 + k])
        return np.unique(total)


def size_classes(n: int, percent: int) -> list[tuple[int, int]]:
    """(parts, most differences) of the size classes in which a set of n grams can meet linked sets.

    A class is that of the smaller set: its own, and lower ones that still hold linked sets."""
    found, low = [], 1.0
    while low <= n:
        high = low * CLASS_RATIO
        top = min(n, int(np.ceil(high)) - 1)  # the largest size of a smaller set in this class
        if 100 * top >= percent * n and top >= low:
            differ = int((100 - percent) * top / percent)
            most = int((100 - percent) * (np.ceil(high) - 1) / percent)
            found.append((max(most + 3, int(np.ceil(high / PART_SIZE))), differ))
        low = high
    return [x for x in found if x[1]]  # without differences only equal sets link


def part_keys(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Per size class: keys of the set's parts, and how many of them may be left out."""
    out, mixed = [], spread(grams)
    for parts, differ in size_classes(len(grams), percent):
        at = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        label = np.uint64(parts) << np.uint64(32)
        keys = spread(np.add.reduceat(mixed, starts) + spread(label + at[starts] + np.uint64(1)))
        shared = len(keys) - differ  # linked sets have at least so many equal parts that are not empty
        if shared < 1:  # too few to rely on: empty parts count as well
            empty = np.setdiff1d(np.arange(parts, dtype="uint64"), at)
            keys = np.concatenate([keys, spread(label + empty + np.uint64(1))])
        out.append((keys, max(0, shared - 1)))
    return out


def outline(grams: np.ndarray) -> np.ndarray:
    """Bitmap of a set as 64-bit words; its length is a power of two that grows with the set."""
    bits = np.zeros(max(64, 1 << (2 * len(grams) - 1).bit_length()), "uint8")
    bits[(grams & np.uint64(len(bits) - 1)).astype("int64")] = 1
    return np.packbits(bits, bitorder="little").view("int64")


def set_parts(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), the profile, outline and parts of each set.

    Equal sets give their parts once a task, so exact copies do not pile up on them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(words), set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingler.grams(text)
                if not len(grams):
                    rows.append((0, None, [], [], []))
                    continue
                whole = int(spread(spread(grams).sum(keepdims=True) + np.uint64(len(grams))).view("int64")[0])
                parts = [] if whole in seen else [{"keys": k.view("int64"), "spare": s}
                                                  for k, s in part_keys(grams, percent)]
                seen.add(whole)
                profile = np.bincount((grams >> np.uint64(64 - PROFILE_BITS)).astype("int64"), minlength=1 << PROFILE_BITS)
                rows.append((len(grams), whole, np.minimum(profile, MANY).astype("int8"), outline(grams), parts))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "profile", "outline", "parts"])
            yield out.astype({"set_id": "Int64"}).assign(doc_id=batch["doc_id"].astype("Int64").values)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "n_shingles long, set_id long, profile array<tinyint>, outline array<long>, "
             "parts array<struct<keys: array<long>, spare: int>>, doc_id long")


def shared_parts(sets: DataFrame) -> DataFrame:
    """(key, set_id): sets and the parts on which they meet others."""
    parts = sets.select("set_id", F.posexplode("parts").alias("class", "p")).select(
        "set_id", F.col("class").cast("byte").alias("class"), F.col("p.spare").alias("spare"),
        F.explode("p.keys").alias("key"))
    same = Window.partitionBy("key")
    met = (parts.withColumn("first", F.min("set_id").over(same)).withColumn("last", F.max("set_id").over(same))
           .withColumn("often", F.count(F.lit(1)).over(same)).where("first < last").drop("first", "last"))
    met = materialize(met, "equal-parts").dropDuplicates(["key", "set_id"])
    rank = F.row_number().over(Window.partitionBy("set_id", "class").orderBy(F.desc("often"), "key"))
    return met.withColumn("rank", rank).where("rank > spare").select("key", "set_id")


def marked(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``documents`` whose doc_id is among the ``wanted``, and few others, found without moving texts.

    The ids are marked in a bitmap, so what every task receives is bounded."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << MARK_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    marks = wanted.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    rows = documents.select("*", word, bit.alias("bit")).join(F.broadcast(marks), "word")
    return rows.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(documents.columns)


def set_fragments(documents: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_id, fragments) of the ``wanted`` sets, one document standing for each."""
    @F.pandas_udf("array<array<long>>")
    def cut(texts: pd.Series) -> pd.Series:
        shingler, edges = Shingler(words), np.arange(1, FRAGMENTS, dtype="uint64") << np.uint64(61)

        def one(text):
            grams = shingler.grams(text)
            return [part.view("int64") for part in np.split(grams, np.searchsorted(grams, edges))]
        return texts.map(one)
    standing = materialize(sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "standing")
    rows = marked(documents.select(F.col("doc_id").cast("long"), "text"), standing).join(standing, "doc_id")
    return materialize(rows.select("set_id", cut(F.col("text")).alias("fragments")), "fragments")


def own_grams(fragments: DataFrame) -> DataFrame:
    """(set_id, own): how many n-grams of a set are in no other set; sets without any are left out."""
    grams = fragments.select("set_id", F.explode(F.flatten("fragments")).alias("gram"))
    single = grams.groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
    return single.groupBy("set_id").agg(F.count(F.lit(1)).alias("own"))


def group_grams(fragments: DataFrame, members: DataFrame) -> DataFrame:
    """(set_id, own): how many n-grams of a member are in no other ``component`` of the ``members``."""
    grams = fragments.join(members, "set_id").select("set_id", "component", F.explode(F.flatten("fragments")).alias("gram"))
    single = grams.groupBy("gram").agg(F.min("component").alias("component"), F.max("component").alias("last")).where(
        "component = last")
    return grams.join(single.select("gram"), "gram").groupBy("set_id").agg(F.count(F.lit(1)).alias("own"))


def room(shared: Column, total: Column, percent: int) -> Column:
    """Whether two sets of ``total`` n-grams can link if they have at most ``shared`` in common."""
    return (100 + percent) * shared >= percent * total


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether the profiles of two sets leave room for a link; never false for linked sets."""
    total = F.col(f"{left}.n") + F.col(f"{right}.n")  # linked sets have similar sizes, too
    most = F.aggregate(F.zip_with(
        f"{left}.profile", f"{right}.profile", lambda p, q: F.when(
            (p == MANY) & (q == MANY), 1 << 20).otherwise(F.least(p, q).cast("int"))), F.lit(0).cast("long"), lambda x, y: x + y)
    near = 100 * F.least(f"{left}.n", f"{right}.n") >= percent * F.greatest(f"{left}.n", f"{right}.n")
    return near & ((100 + percent) * most >= percent * total)


def outlines_near(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose outlines differ in no more bits than linked sets can differ in n-grams."""
    def at_length(words: str, other: str) -> Column:
        half = F.expr(f"cast(size({words}) / 2 as int)")
        folded = F.zip_with(F.slice(words, F.lit(1), half), F.slice(words, half + 1, half), lambda p, q: p.bitwiseOR(q))
        return F.when(F.size(words) > F.size(other), folded).otherwise(F.col(words))
    both = (pairs.join(outlines.select(F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("outline").alias("x")), "a")
            .join(outlines.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("outline").alias("y")), "b"))
    differ = F.aggregate(F.zip_with(at_length("x", "y"), at_length("y", "x"), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                         F.lit(0).cast("long"), lambda total, bits: total + bits)
    return both.where((100 + percent) * differ <= (100 - percent) * (F.col("na") + F.col("nb"))).select("a", "b")


def overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """(a, b, common, both) by overlaps counted in each fragment and summed per pair."""
    left = fragments.select(F.col("set_id").alias("a"), F.col("fragments").alias("x"))
    right = fragments.select(F.col("set_id").alias("b"), F.col("fragments").alias("y"))

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", total(F.zip_with("x", "y", lambda p, q: F.size(F.array_intersect(p, q)))).alias("common"),
        total(F.zip_with("x", "y", lambda p, q: F.size(p) + F.size(q))).alias("both"))


def rare_meetings(members: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets of one ``home`` in different components that may link, ``a`` being ``away`` from the home's own.

    A set that links with another lacks few of its n-grams, so it has one of the
    few that are rarest at this home. Near copies meet on what they changed alike
    and not on the text that all of them have. Only a set with hardly any rare
    n-grams is compared with all others, of the sizes for which these are too few."""
    grams = members.join(fragments, "set_id").select(members.columns + [F.explode(F.flatten("fragments")).alias("gram")])
    homes = members.groupBy("home").agg(F.count(F.lit(1)).alias("sets"), F.min("n").alias("least"))
    often = grams.groupBy("home", "gram").agg(
        F.count(F.lit(1)).alias("often"), (F.min("component") != F.max("component")).alias("met"))
    # ``rarer`` n-grams come before this one; if it is the first that another set has, that set lacks them all
    rarer = F.row_number().over(Window.partitionBy("home", "set_id").orderBy("met", "often", "gram")) - 1
    rare = (grams.where("away").join(often, ["home", "gram"]).withColumn("rarer", rarer).join(homes, "home")
            .where(F.col("met") & room(F.col("n") - F.col("rarer"), F.col("n") + F.col("least"), percent)))
    rare = materialize(rare.select("home", "gram", F.col("set_id").alias("a"), F.col("component").alias("ca"), F.col("n").alias("na"),
                                   "rarer", "least", (2 * F.col("often") > F.col("sets")).alias("common")), "rare-grams")
    most = F.floor((100 + percent) * (F.col("na") - F.min("rarer")) / percent - F.col("na"))
    least = F.greatest("least", F.ceil(percent * F.col("na") / 100))
    sized = (rare.where("common").groupBy("home", "a", "ca", "na", "least").agg(most.alias("most")).withColumn("least", least)
             .where("most >= least").withColumn("nb", F.explode(F.sequence("least", "most"))).drop("least", "most"))

    def other(table: DataFrame) -> DataFrame:
        return table.withColumnsRenamed({"set_id": "b", "component": "cb", "n": "nb", "away": "awayb"})
    # of two sets that are away, the smaller looks for the larger, as that one can lack fewer of its n-grams
    new = (F.col("ca") != F.col("cb")) & (~F.col("awayb") | (F.struct("na", "a") < F.struct("nb", "b")))
    by_gram = rare.where("not common").join(other(grams), ["home", "gram"]).where(
        new & room(F.col("na") - F.col("rarer"), F.col("na") + F.col("nb"), percent))
    by_size = sized.join(other(members), ["home", "nb"]).where(new)
    return by_gram.select("a", "b").unionByName(by_size.select("a", "b")).distinct()


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) for every row.

    Two documents link when their sets of distinct ``words``-word n-grams have a
    Jaccard similarity of ``percent`` percent or more. Texts with fewer words
    are one n-gram; NULL and blank texts have none and link with nothing, so
    they are their own group. Repeated rows are answered each. A NULL doc_id
    takes part, but no group is named by it unless it stands alone. Other
    columns are left out."""
    with scratch_scope(documents.sparkSession):
        sets, groups = linked_sets(documents, words, percent)
        sets = materialize(sets.select("doc_id", "n_shingles", "set_id"), "document-sets", keep=True)
        groups = materialize(groups, "linked-sets", keep=True)
    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def linked_sets(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every document's set, and (node, component) of the sets that have links."""
    with scratch_scope(documents.sparkSession):  # the parts take most of the space, and only meetings need them
        parts = materialize(set_parts(documents, words, percent), "set-parts")
        sets = materialize(parts.drop("parts"), "sets", keep=True)
        meetings = materialize(shared_parts(parts), "meetings", keep=True)
    wanted = materialize(meetings.select("set_id").distinct(), "met-sets")
    fragments = set_fragments(documents, sets, wanted, words)
    profiles = sets.join(wanted, "set_id").groupBy("set_id").agg(
        F.first(F.struct(F.col("n_shingles").alias("n"), "profile", "outline")).alias("s"))
    # A set links with none if too many of its n-grams are in no other set.
    profiles = materialize(profiles.join(own_grams(fragments), "set_id", "left").select(
        "set_id", "s.*", (F.col("s.n") - F.coalesce("own", F.lit(0))).alias("shared"))
        .where(100 * F.col("shared") >= percent * F.col("n")), "profiles")
    outlines, sizes = profiles.select("set_id", "n", "outline"), profiles.select("set_id", "n", "shared")
    profiles = profiles.select("set_id", F.struct("n", "profile").alias("s"))

    # The leader of a part is the set with the smallest share of own n-grams: copies that were edited
    # independently are all nearer to it than to each other. Sets that share a part share its leader.
    meetings = meetings.join(sizes, "set_id")
    leader = F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("share"), (-F.col("n")).alias("size"), "set_id"))
    leaders = meetings.groupBy("key").agg(leader.alias("leader"), F.min("n").alias("least"), F.count(F.lit(1)).alias("sets"))
    led = materialize(meetings.join(leaders.where("sets > 1"), "key").where(
        room(F.col("shared"), F.col("n") + F.col("least"), percent)).select("leader", "set_id").distinct(), "led")

    def linked(pairs: DataFrame) -> DataFrame:
        counts = overlaps(materialize(outlines_near(pairs, outlines, percent), "near-pairs"), fragments)
        return materialize(counts.where(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
                           .select("a", "b"), "linked")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs of a set and a leader that are in different groups and may link."""
        known = materialize(sizes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", "n", "shared", F.coalesce("component", "set_id").alias("c")), "known")

        def side(name: str) -> DataFrame:
            return known.select(F.col("set_id").alias(name), *[F.col(c).alias(c + name) for c in ("n", "shared", "c")])
        # sizes and groups first: they rule out most pairs before the wider profiles are joined
        near = pairs.join(side("a"), "a").join(side("b"), "b").where(
            (F.col("ca") != F.col("cb")) & room(F.least("shareda", "sharedb"), F.col("na") + F.col("nb"), percent))
        return (near.select("a", "b").join(profiles.select(F.col("set_id").alias("a"), F.col("s").alias("x")), "a")
                .join(profiles.select(F.col("set_id").alias("b"), F.col("s").alias("y")), "b")
                .where(may_link("x", "y", percent)).select("a", "b"))

    # Most sets link with the first of all their leaders; only the others are compared with more.
    groups = documents.sparkSession.createDataFrame([], "node long, component long")
    first = led.groupBy(F.col("set_id").alias("b")).agg(F.min("leader")["set_id"].alias("a")).where("a <> b")
    links = linked(apart(first, groups))
    groups = materialize(connected_components(links), "groups")
    led = led.select(F.col("leader.set_id").alias("leader"), "set_id")
    links = links.unionByName(linked(apart(led.toDF("a", "b").where("a <> b"), groups)))
    groups = materialize(connected_components(links), "groups")

    # Sets outside their leader's group may still link with others whose leader is in that group.
    named = groups.withColumnRenamed("node", "set_id")
    member = (led.join(named.toDF("leader", "home"), "leader", "left")
              .select("set_id", F.coalesce("home", "leader").alias("home")).distinct()
              .join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    member = materialize(member.withColumn("away", F.col("component") != F.col("home")), "members")
    member = materialize(member.join(member.where("away").select("home").distinct(), "home"), "open-members")
    own = group_grams(fragments, member.select("set_id", "component").distinct())
    member = materialize(member.join(sizes.select("set_id", "n"), "set_id").join(own, "set_id", "left").withColumn(
        "shared", F.col("n") - F.coalesce("own", F.lit(0))).drop("own"), "close-members")
    least = member.groupBy("home").agg(F.min("n").alias("least"))
    member = materialize(member.join(least, "home").where(
        room(F.col("shared"), F.col("n") + F.col("least"), percent)).drop("shared", "least"), "able-members")
    rest = materialize(rare_meetings(member, fragments, percent), "rare-meetings")
    more = linked(apart(rest, groups))
    if more.limit(1).count():
        groups = connected_components(links.unionByName(more))
    return sets, groups


def one_per_group(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` whose doc_id names their group, with all their columns.

    Of repeated rows one stays. Rows without a doc_id cannot be told apart and all
    stay, as do different texts with one doc_id if any of them names its group."""
    groups = materialize(similar_groups(documents, words, percent).select("doc_id", "component_id"), "document-groups")
    copies = materialize(groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("names")).where("not names").select("doc_id"), "copies")
    kept = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.limit(1).count():  # ids are meant to be unique, and comparing whole rows moves their texts
        kept = kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(
            kept.where("doc_id is null"))
    return kept


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are 85 percent alike or more."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
